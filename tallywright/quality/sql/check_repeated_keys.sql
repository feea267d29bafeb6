WITH keys(subject, key_1, key_2, key_3) AS (
    SELECT 'attendance_daily_fact', attendance_key, NULL::VARCHAR, NULL::VARCHAR FROM attendance_daily_fact
    UNION ALL
    SELECT 'encounter_fact', encounter_id, NULL, NULL FROM encounter_fact WHERE encounter_id IS NOT NULL
    UNION ALL
    SELECT 'cafe_tenders_clean', store_id, business_date::VARCHAR, shift FROM cafe_tenders_clean
    UNION ALL
    SELECT 'work_order_lines_clean', wo_number, line_no::VARCHAR, NULL FROM work_order_lines_clean
    UNION ALL
    SELECT 'recon_card_vs_bank', processor, store_id, batch_date::VARCHAR FROM recon_card_vs_bank
    UNION ALL
    SELECT 'recon_cash_vs_bank', store_id, business_date::VARCHAR, NULL FROM recon_cash_vs_bank
)
SELECT subject, key_1, key_2, key_3, count(*) AS copies FROM keys GROUP BY ALL HAVING count(*) > 1
