SELECT @trim(l.wo_number) AS wo_number,
       (SELECT min(store_id) FROM store_xref WHERE auto_shop_code = @trim(shop_code)) AS store_id,
       @us_time(l.closed_at) AS closed_at,
       (@us_time(l.closed_at))::DATE AS business_date,
       @int(l.line_no) AS line_no,
       @upper(l.line_type) AS line_type,
       item_code AS item_code_raw,
       l.part_key, sku,
       (@trim(item_code) <> vendor_part_no) IS TRUE AS code_was_normalized,
       @trim(l.description) AS description,
       @int(l.qty) AS qty,
       @currency(l.amount) AS amount,
       @upper(l.payment_method) AS payment_method,
       @upper(l.payment_method) <> 'CASH' AS is_card
FROM (SELECT *, if(@upper(line_type) = 'PART', @key(item_code), NULL) AS part_key FROM auto_work_order_lines) l
LEFT JOIN listed_part_numbers p ON p.part_key = l.part_key
