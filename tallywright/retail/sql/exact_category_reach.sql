SELECT coalesce(label, 'ALL') AS category, week_start,
       count(*) AS lines, @total(sum(line_amount)) AS net_sales, count(DISTINCT txn_id) AS baskets
FROM (SELECT *, coalesce(category, '(none)') AS label, @monday(business_date) AS week_start FROM register_lines_clean)
WHERE business_date IS NOT NULL
GROUP BY CUBE (label, week_start)
HAVING count(*) > 0
