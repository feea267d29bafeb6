WITH sales AS (
    SELECT week_start, @total(coalesce(sum(s.net_sales), 0)) AS net_sales, sum(s.cost) AS cost
    FROM weekly_scorecard s GROUP BY ALL
), weeks AS (
    SELECT week_start, prior_week, net_sales,
           if(net_sales = 0, 0, (net_sales - cost) / net_sales) AS margin_ratio,
           sum(c.items_checked)::BIGINT AS items_checked,
           sum(items_matched) / sum(c.items_checked) AS match_rate,
           sum(c.open_exceptions)::BIGINT AS open_exceptions,
           @total(sum(c.open_amount)) AS open_amount
    FROM sales JOIN report_weeks USING (week_start) LEFT JOIN weekly_check_summary c USING (week_start)
    GROUP BY ALL
)
SELECT w.* EXCLUDE (prior_week),
       (w.net_sales - p.net_sales) / nullif(abs(p.net_sales), 0) AS sales_change,
       CASE WHEN @exact(sales_change) >= 0.005 THEN 'up' WHEN @exact(sales_change) <= -0.005 THEN 'down'
            WHEN sales_change IS NOT NULL THEN 'flat' END AS sales_trend,
       if(p.net_sales <> 0, w.margin_ratio - p.margin_ratio, NULL) AS margin_change,
       CASE WHEN @exact(margin_change) >= 0.0005 THEN 'up' WHEN @exact(margin_change) <= -0.0005 THEN 'down'
            ELSE 'flat' END AS margin_trend,
       (w.open_amount - p.open_amount) / nullif(abs(p.open_amount), 0) AS open_change,
       CASE WHEN @exact(open_change) >= 0.005 THEN 'up' WHEN @exact(open_change) <= -0.005 THEN 'down'
            WHEN open_change IS NOT NULL THEN 'flat' END AS open_trend
FROM weeks w LEFT JOIN weeks p ON p.week_start = w.prior_week
