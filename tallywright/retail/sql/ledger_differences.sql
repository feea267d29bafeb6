WITH booked AS (
    SELECT store_id, posting_date AS business_date, department, sum(net_credit) AS revenue
    FROM journal_lines_clean
    WHERE is_revenue
    GROUP BY ALL
)
SELECT store_id, business_date, @monday(business_date) AS week_start, department,
       @total(coalesce(net_sales, 0)) AS pos_sales,
       @total(coalesce(revenue, 0)) AS gl_sales,
       @total(gl_sales - pos_sales) AS difference,
       store_id || '|' || business_date || '|' || department AS row_key
FROM daily_department_sales FULL JOIN booked USING (store_id, business_date, department)
