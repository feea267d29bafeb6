WITH lines AS (
    SELECT row_number() OVER (ORDER BY b.post_date, b.description, b.amount) AS bank_line_id,
           @date(b.post_date) AS post_date,
           @trim(b.description) AS description,
           @money(b.amount) AS amount,
           regexp_extract(b.description, '(BD|BAG) (\d{8})', 2) AS full_date,
           regexp_extract(b.description, 'BATCH (\d{4})', 1) AS month_day
    FROM bank_transactions b
)
SELECT bank_line_id, post_date, description, amount,
       if(description[:8] = 'ZELVOPAY', 'ZELVOPAY',
          if(description[:7] IN ('MIRETAB', 'ORVAULT'), description[:7], 'OTHER')) AS processor,
       if(full_date <> '', @compact_date(full_date),
          (SELECT max(day)
           FROM (SELECT @compact_date(printf('%04d', year(post_date) - back) || month_day) AS day
                 FROM range(2) t(back))
           WHERE day <= post_date)) AS batch_date,
       coalesce(
           (SELECT min(store_id) FROM store_xref
            WHERE card_merchant_id = nullif(regexp_extract(description, 'MID (\d+)', 1), '')),
           (SELECT min(store_id) FROM store_xref
            WHERE cafe_merchant_id = nullif(regexp_extract(description, 'PAY DEP ([A-Z]{2}-\d+)', 1), '')),
           (SELECT min(store_id) FROM store_xref
            WHERE retail_store_no = nullif(regexp_extract(description, 'LOC (\d+)', 1), ''))
       ) AS store_id
FROM lines
