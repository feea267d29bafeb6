WITH unpaid AS (
    SELECT processor, store_id, batch_date, expected_deposit AS expected
    FROM recon_card_vs_bank WHERE match_status = 'missing' AND bank_line_id IS NULL AND store_id IS NOT NULL
    UNION ALL
    SELECT 'ORVAULT', store_id, business_date, expected_cash
    FROM recon_cash_vs_bank WHERE match_status = 'missing' AND bank_line_id IS NULL AND store_id IS NOT NULL
)
SELECT bank_line_id, d.processor, amount,
       count(expected) OVER (PARTITION BY bank_line_id) AS candidates,
       u.store_id AS suggested_store, u.batch_date AS suggested_date, @total(amount - expected) AS gap
FROM bank_lines_parse d SEMI JOIN check_deposits_identified USING (bank_line_id)
LEFT JOIN unpaid u
  ON u.processor = d.processor AND abs(d.amount - expected) <= 1 AND d.post_date - u.batch_date BETWEEN 0 AND 14
 AND (d.store_id = u.store_id) IS NOT FALSE AND (d.batch_date = u.batch_date) IS NOT FALSE
QUALIFY row_number() OVER (PARTITION BY bank_line_id ORDER BY abs(gap), u.batch_date DESC, u.store_id) = 1
