WITH lines AS (
    SELECT processor, store_id, batch_date, deposit_date, deposit_amount, expected_deposit AS expected
    FROM recon_card_vs_bank
    UNION ALL
    SELECT 'ORVAULT', store_id, business_date, deposit_date, deposit_amount, expected_cash
    FROM recon_cash_vs_bank
)
SELECT processor, store_id, batch_date,
       count(*) AS deposits, max(deposit_date) AS last_deposit_date, @total(sum(deposit_amount)) AS deposited,
       expected, @total(deposited - expected) AS difference,
       CASE WHEN difference > 1 THEN 'over'
            WHEN difference < -1 THEN 'short'
            WHEN difference IS NOT NULL THEN 'matched'
            ELSE if(expected IS NULL, 'unexpected_deposit', 'missing') END AS match_status
FROM lines
WHERE store_id IS NOT NULL AND batch_date IS NOT NULL
GROUP BY processor, store_id, batch_date, expected
HAVING count(*) > 1
