WITH results(rule, target, rows_checked, failures) AS (
    SELECT 'unique', 'store_dimension.store_id', count(*),
        (SELECT count(*) FROM (SELECT 1 FROM store_dimension GROUP BY store_id HAVING count(store_id) > 1))
    FROM store_dimension
    UNION ALL
    SELECT 'not_null', 'store_dimension.store_id', count(*), count(*) - count(store_id) FROM store_dimension
    UNION ALL
    SELECT 'unique', 'exception_ledger.exception_id', count(*),
        (SELECT count(*) FROM (SELECT 1 FROM exception_ledger GROUP BY exception_id HAVING count(exception_id) > 1))
    FROM exception_ledger
    UNION ALL
    SELECT 'not_null', 'exception_ledger.exception_id', count(*),
        count(*) - count(exception_id)
    FROM exception_ledger
    UNION ALL
    SELECT 'not_null', 'exception_ledger.store_id', count(*), count(*) - count(store_id) FROM exception_ledger
    UNION ALL
    SELECT 'parent', 'daily_department_sales.store_id', count(*),
        count(store_id) FILTER (store_id NOT IN (SELECT store_id FROM store_dimension))
    FROM daily_department_sales
    UNION ALL
    SELECT 'parent', 'exception_ledger.store_id', count(*),
        count(store_id) FILTER (store_id NOT IN (SELECT store_id FROM store_dimension))
    FROM exception_ledger
    UNION ALL
    SELECT 'accepted', 'recon_sales_vs_ledger.match_status', count(*),
        count(DISTINCT match_status) FILTER (
            match_status NOT IN ('matched', 'timing', 'wrong_store', 'wrong_department', 'unexplained'))
    FROM recon_sales_vs_ledger
    UNION ALL
    SELECT 'accepted', 'recon_card_vs_bank.match_status', count(*),
        count(DISTINCT match_status) FILTER (
            match_status NOT IN ('unexpected_deposit', 'missing', 'late', 'matched', 'fee_above_contract', 'short',
                'over'))
    FROM recon_card_vs_bank
    UNION ALL
    SELECT 'accepted', 'recon_cash_vs_bank.match_status', count(*),
        count(DISTINCT match_status) FILTER (
            match_status NOT IN ('unexpected_deposit', 'missing', 'matched', 'short', 'over'))
    FROM recon_cash_vs_bank
    UNION ALL
    SELECT 'accepted', 'recon_parts_vs_inventory.match_status', count(*),
        count(DISTINCT match_status) FILTER (
            match_status NOT IN ('unmapped_part', 'not_issued', 'qty_mismatch', 'matched'))
    FROM recon_parts_vs_inventory
    UNION ALL
    SELECT 'accepted', 'recon_product_master.match_status', count(*),
        count(DISTINCT match_status) FILTER (match_status NOT IN ('not_in_master', 'price_mismatch', 'matched'))
    FROM recon_product_master
    UNION ALL
    SELECT 'accepted', 'exception_ledger.severity', count(*),
        count(DISTINCT severity) FILTER (severity NOT IN ('High', 'Medium', 'Low'))
    FROM exception_ledger
    UNION ALL
    SELECT 'range', 'weekly_check_summary.match_rate', count(*),
        count(*) FILTER (match_rate NOT BETWEEN 0 AND 1)
    FROM weekly_check_summary
    UNION ALL
    SELECT 'range', 'weekly_scorecard.gross_margin_pct', count(*),
        count(*) FILTER (gross_margin_pct NOT BETWEEN 0 AND 1)
    FROM weekly_scorecard
    UNION ALL
    SELECT 'grain', 'recon_sales_vs_ledger', count(*),
        (SELECT count(*) FROM (SELECT 1 FROM recon_sales_vs_ledger
                               GROUP BY store_id, business_date, department HAVING count(*) > 1))
    FROM recon_sales_vs_ledger
    UNION ALL
    SELECT 'grain', 'recon_card_vs_bank', count(*),
        (SELECT count(*) FROM (SELECT 1 FROM recon_card_vs_bank
                               GROUP BY processor, store_id, batch_date HAVING count(*) > 1))
    FROM recon_card_vs_bank
    UNION ALL
    SELECT 'grain', 'recon_cash_vs_bank', count(*),
        (SELECT count(*) FROM (SELECT 1 FROM recon_cash_vs_bank
                               GROUP BY store_id, business_date HAVING count(*) > 1))
    FROM recon_cash_vs_bank
    UNION ALL
    SELECT 'grain', 'recon_parts_vs_inventory', count(*),
        (SELECT count(*) FROM (SELECT 1 FROM recon_parts_vs_inventory
                               GROUP BY wo_number, line_no HAVING count(*) > 1))
    FROM recon_parts_vs_inventory
    UNION ALL
    SELECT 'grain', 'daily_department_sales', count(*),
        (SELECT count(*) FROM (SELECT 1 FROM daily_department_sales
                               GROUP BY store_id, business_date, department HAVING count(*) > 1))
    FROM daily_department_sales
    UNION ALL
    SELECT 'grain', 'recon_product_master', count(*),
        (SELECT count(*) FROM (SELECT 1 FROM recon_product_master
                               GROUP BY store_id, sku, week_start HAVING count(*) > 1))
    FROM recon_product_master
    UNION ALL
    SELECT 'grain', 'weekly_check_summary', count(*),
        (SELECT count(*) FROM (SELECT 1 FROM weekly_check_summary
                               GROUP BY check_name, week_start HAVING count(*) > 1))
    FROM weekly_check_summary
    UNION ALL
    SELECT 'grain', 'weekly_scorecard', count(*),
        (SELECT count(*) FROM (SELECT 1 FROM weekly_scorecard
                               GROUP BY week_start, store_id, department HAVING count(*) > 1))
    FROM weekly_scorecard
    UNION ALL
    SELECT 'conserved', 'daily_department_sales', count(*),
        (SELECT count(*) FROM check_sales_conserved WHERE NOT passed)
    FROM daily_department_sales
    UNION ALL
    SELECT 'valid_amount', 'exception_ledger.amount', count(*),
        count(*) FILTER ((amount >= 0) IS NOT TRUE)
    FROM exception_ledger
)
SELECT *, failures = 0 AS passed FROM results
