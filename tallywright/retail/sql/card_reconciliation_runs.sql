-- The card reconciliation as of 2026-01-04 (run 1) and with everything known (run 2).
WITH batches AS (
    SELECT * EXCLUDE (contract_fee_rate) FROM card_batches_expected, range(1, 3) t(run)
    WHERE run = 2 OR batch_date <= '2026-01-04'
), credits AS (
    SELECT * FROM bank_lines_parse, range(1, 3) t(run)
    WHERE processor IN ('ZELVOPAY', 'MIRETAB') AND (run = 2 OR post_date <= '2026-01-04')
), compared AS (
    SELECT run, processor, store_id, batch_date, @monday(batch_date) AS week_start,
           card_gross, contract_fee_rate, expected_deposit,
           @total(amount) AS deposit_amount,
           post_date AS deposit_date,
           (post_date - batch_date)::INTEGER AS days_to_deposit,
           @total(amount - expected_deposit) AS difference,
           round(@exact((card_gross - amount) / if(card_gross > 0, card_gross, NULL)), 5)::DECIMAL(18, 5)
               AS implied_fee_rate,
           bank_line_id,
           difference < -1 AND implied_fee_rate - contract_fee_rate BETWEEN 0.003 AND 0.008 AS fee_like
    FROM (SELECT * FROM batches FULL JOIN credits USING (run, processor, store_id, batch_date))
    LEFT JOIN listed_processors USING (processor)
)
SELECT * EXCLUDE (fee_like),
       CASE WHEN card_gross IS NULL THEN 'unexpected_deposit'
            WHEN deposit_amount IS NULL THEN 'missing'
            WHEN abs(difference) <= 1 THEN if(days_to_deposit > 6, 'late', 'matched')
            WHEN fee_like AND 3 <= (
                SELECT count(*) FROM compared o
                WHERE o.fee_like AND o.run = c.run AND o.processor = c.processor AND o.store_id = c.store_id
                  AND abs(o.batch_date - c.batch_date) <= 7) THEN 'fee_above_contract'
            ELSE if(difference < 0, 'short', 'over') END AS match_status
FROM compared c
