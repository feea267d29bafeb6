WITH tills AS (
    SELECT store_id, business_date, @total(sum(gross)) AS expected_cash
    FROM (SELECT store_id, business_date, gross FROM taxed_takings WHERE tender_type = 'CASH'
          UNION ALL
          SELECT store_id, business_date, cash_total FROM cafe_tenders_clean)
    GROUP BY ALL
), bags AS (
    SELECT *, batch_date AS business_date FROM bank_lines_parse WHERE processor = 'ORVAULT'
)
SELECT store_id, business_date, @monday(business_date) AS week_start, expected_cash,
       @total(amount) AS deposit_amount,
       post_date AS deposit_date,
       @total(amount - expected_cash) AS difference,
       bank_line_id,
       CASE WHEN difference > 1 THEN 'over'
            WHEN difference < -1 THEN 'short'
            WHEN difference IS NOT NULL THEN 'matched'
            ELSE if(expected_cash IS NULL, 'unexpected_deposit', 'missing') END AS match_status
FROM tills FULL JOIN bags USING (store_id, business_date)
