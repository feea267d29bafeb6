WITH departments AS (
    SELECT s.week_start, s.store_id, s.department, s.net_sales, s.cost, p.net_sales AS prior_sales,
           s.transactions, s.open_exceptions, s.open_amount
    FROM weekly_scorecard s
    JOIN report_weeks w ON w.week_start = s.week_start
    LEFT JOIN weekly_scorecard p ON p.week_start = prior_week AND p.store_id = s.store_id
        AND p.department = s.department
    WHERE s.store_id IS NOT NULL
), store_sales AS (
    SELECT week_start, store_id, 'Total' AS department, @total(coalesce(sum(d.net_sales), 0)) AS net_sales,
           @total(coalesce(sum(d.cost), 0)) AS cost, @total(coalesce(sum(d.prior_sales), 0)) AS prior_sales
    FROM (SELECT week_start, store_id FROM report_weeks, store_xref)
        LEFT JOIN departments d USING (week_start, store_id)
    GROUP BY week_start, store_id
), totals AS (
    SELECT s.*, count(amount) AS open_exceptions, @total(coalesce(sum(amount), 0)) AS open_amount,
           count(*) FILTER (e.store_id IS NOT NULL AND (e.department IN ('Retail', 'Café', 'Auto Center')) IS NOT TRUE)
               AS cross_department_exceptions
    FROM store_sales s LEFT JOIN open_exceptions e ON e.week_start = s.week_start AND e.store_id = s.store_id
    GROUP BY ALL
)
SELECT week_start, store_id, department, net_sales, prior_sales,
       (net_sales - prior_sales) / nullif(abs(prior_sales), 0) AS sales_change,
       (net_sales - cost) / nullif(net_sales, 0) AS margin_ratio,
       transactions, open_exceptions, open_amount, cross_department_exceptions
FROM (SELECT * FROM departments UNION ALL BY NAME SELECT * FROM totals)
