WITH batches AS (
    SELECT 'ZELVOPAY' AS processor, store_id, business_date AS batch_date, @total(sum(gross)) AS card_gross
    FROM taxed_takings
    WHERE tender_type = 'CARD'
    GROUP BY store_id, business_date
    UNION ALL
    SELECT 'MIRETAB', store_id, batch_date, @total(sum(card_total))
    FROM cafe_tenders_clean
    GROUP BY store_id, batch_date
)
SELECT batches.*, contract_fee_rate,
       @total(card_gross - round(card_gross::DECIMAL(28, 2) * contract_fee_rate, 2)) AS expected_deposit
FROM batches LEFT JOIN listed_processors USING (processor)
