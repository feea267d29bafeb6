SELECT txn_id,
       (SELECT min(store_id) FROM store_xref WHERE retail_store_no = @trim(store_no)) AS store_id,
       @int(l.register_no) AS register_no,
       @time(l.txn_ts) AS txn_ts,
       (@time(l.txn_ts))::DATE AS business_date,
       @sku(l.sku) AS sku,
       @trim(l.item_description) AS item_description,
       @int(l.qty) AS qty,
       @money(l.unit_price) AS unit_price,
       @money(l.line_discount) AS line_discount,
       @money(l.line_amount) AS line_amount,
       @upper(l.tender_type) AS tender_type,
       p.sku IS NOT NULL AS in_product_master,
       category, unit_cost
FROM retail_pos_lines l
LEFT JOIN listed_products p ON p.sku = @sku(l.sku)
