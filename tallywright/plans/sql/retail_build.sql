WITH marts(table_name, row_count, summed) AS (
    SELECT 'store_dimension', count(*), sum(1.00) FROM store_dimension
    UNION ALL
    SELECT 'daily_department_sales', count(*), sum(net_sales) FROM daily_department_sales
    UNION ALL
    SELECT 'recon_sales_vs_ledger', count(*), sum(difference) FROM recon_sales_vs_ledger
    UNION ALL
    SELECT 'recon_card_vs_bank', count(*), sum(expected_deposit) FROM recon_card_vs_bank
    UNION ALL
    SELECT 'recon_cash_vs_bank', count(*), sum(expected_cash) FROM recon_cash_vs_bank
    UNION ALL
    SELECT 'recon_parts_vs_inventory', count(*), sum(amount_at_risk) FROM recon_parts_vs_inventory
    UNION ALL
    SELECT 'recon_product_master', count(*), sum(price_impact) FROM recon_product_master
    UNION ALL
    SELECT 'exception_ledger', count(*), sum(amount) FROM exception_ledger
    UNION ALL
    SELECT 'weekly_check_summary', count(*), sum(open_amount) FROM weekly_check_summary
    UNION ALL
    SELECT 'weekly_scorecard', count(*), sum(gross_margin) FROM weekly_scorecard
), gate AS (
    SELECT (SELECT count(*) FROM retail_source_checks WHERE NOT passed) +
           (SELECT count(*) FROM retail_mart_checks WHERE NOT passed) AS failed_checks,
           sum(unreadable)::BIGINT AS unreadable_values
    FROM check_unreadable_values
    WHERE table_name NOT IN ('attendance_daily', 'students', 'encounters')
)
SELECT table_name, row_count, coalesce(summed, 0)::DECIMAL(18, 2) AS control_total, failed_checks, unreadable_values,
       failed_checks + unreadable_values = 0 AS published
FROM marts, gate
