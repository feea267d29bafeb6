WITH sales AS (
    SELECT week_start, store_id, department, @total(sum(d.net_sales)) AS net_sales, @total(sum(d.cost)) AS cost,
           sum(d.transactions)::BIGINT AS transactions
    FROM daily_department_sales d
    WHERE week_start IS NOT NULL
    GROUP BY ALL
)
SELECT week_start, store_id, department, net_sales, cost,
       @total(net_sales - cost) AS gross_margin,
       round(@exact(1 - cost / nullif(net_sales, 0)), 4)::DECIMAL(18, 4) AS gross_margin_pct,
       transactions,
       count(amount) AS open_exceptions,
       @total(coalesce(sum(amount), 0)) AS open_amount
FROM sales LEFT JOIN open_exceptions USING (week_start, store_id, department)
GROUP BY ALL
