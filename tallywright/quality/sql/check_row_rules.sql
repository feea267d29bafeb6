SELECT 'not_null' AS rule, 'register_lines_clean.store_id' AS target, txn_id AS record, NULL::VARCHAR AS bad_value
FROM register_lines_clean WHERE store_id IS NULL
UNION ALL
SELECT 'not_null', 'work_order_lines_clean.store_id', wo_number, NULL
FROM work_order_lines_clean WHERE store_id IS NULL
UNION ALL
SELECT 'not_null', 'work_order_lines_clean.closed_at', wo_number, NULL
FROM work_order_lines_clean WHERE closed_at IS NULL
UNION ALL
SELECT 'not_null', 'cafe_sales_clean.food_cost_pct', item_code, NULL
FROM cafe_sales_clean WHERE food_cost_pct IS NULL
UNION ALL
SELECT 'accepted', 'register_lines_clean.tender_type', txn_id, tender_type
FROM register_lines_clean WHERE tender_type NOT IN ('CARD', 'CASH')
UNION ALL
SELECT 'accepted', 'work_order_lines_clean.line_type', wo_number, line_type
FROM work_order_lines_clean WHERE line_type NOT IN ('PART', 'LABOR', 'FEE')
UNION ALL
SELECT 'range', 'weekly_scorecard.gross_margin_pct', week_start || '|' || store_id || '|' || department,
       gross_margin_pct::VARCHAR
FROM weekly_scorecard WHERE gross_margin_pct NOT BETWEEN 0 AND 1
UNION ALL
SELECT 'valid_amount', 'exception_ledger.amount', exception_id, amount::VARCHAR
FROM exception_ledger WHERE (amount >= 0) IS NOT TRUE
