WITH shortfalls AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY business_date, store_id, department) AS entry_no
    FROM offset_pairs_one_to_one
    WHERE explanation IN ('wrong_store', 'wrong_department') AND difference < 0
), corrections AS MATERIALIZED (
    SELECT s.entry_no, s.explanation AS reason, side.store_id, side.business_date, side.department,
           (SELECT min(gl_entity) FROM store_xref AS x WHERE x.store_id = side.store_id) AS entity,
           (SELECT min(code) FROM lookups AS l
            WHERE list_name = 'account' AND l.department = side.department AND @flag(is_revenue)) AS account,
           @total(if(side.difference > 0, -s.difference, 0)) AS debit,
           @total(if(side.difference < 0, -s.difference, 0)) AS credit,
           side.difference AS difference_before
    FROM shortfalls AS s
    JOIN offset_pairs_one_to_one AS side ON side.business_date = s.business_date
     AND [side.store_id, side.department] IN ([s.store_id, s.department], [s.partner_store, s.partner_department])
), corrected_journal AS MATERIALIZED (
    SELECT * FROM gl_journal
    UNION ALL BY NAME
    SELECT entity, strftime(business_date, '%Y%m%d') AS posting_date, account, debit::VARCHAR AS debit,
           credit::VARCHAR AS credit
    FROM corrections
)
SELECT corrections.*, again.difference AS difference_after, abs(again.difference) <= 1.00 AS cleared
FROM corrections
LEFT JOIN recon_sales_vs_ledger[gl_journal := corrected_journal] AS again USING (store_id, business_date, department)
