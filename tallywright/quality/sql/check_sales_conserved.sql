WITH sources(department, source_total) AS (
    SELECT 'Retail', @total(sum(line_amount)) FROM register_lines_clean
    UNION ALL
    SELECT 'Café', @total(sum(net_sales)) FROM cafe_sales_clean
    UNION ALL
    SELECT 'Auto Center', @total(sum(amount)) FROM work_order_lines_clean
)
SELECT department, source_total,
       @total(sum(net_sales)) AS mart_total,
       @total(mart_total - source_total) AS difference,
       (abs(difference) <= 0.01) IS TRUE AS passed
FROM sources LEFT JOIN daily_department_sales USING (department)
GROUP BY department, source_total
