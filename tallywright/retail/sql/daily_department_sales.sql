WITH lines AS (
    SELECT store_id, business_date, 'Retail' AS department, line_amount AS amount,
           coalesce(unit_cost::DECIMAL(30, 5) * qty, 0.8 * line_amount) AS line_cost,
           txn_id AS ticket, NULL::INTEGER AS dishes, unit_cost IS NULL AS estimated
    FROM register_lines_clean
    UNION ALL
    SELECT store_id, business_date, 'Café', net_sales, net_sales * food_cost_pct, NULL, qty_sold, false
    FROM cafe_sales_clean
    UNION ALL
    SELECT store_id, business_date, 'Auto Center', amount,
           if(line_type = 'PART', coalesce(unit_cost::DECIMAL(30, 5) * qty, 0.78 * amount),
              if(line_type = 'LABOR', 0.45 * amount, 0)),
           wo_number, NULL, (line_type = 'PART' AND unit_cost IS NULL) IS TRUE
    FROM work_order_lines_clean LEFT JOIN listed_products USING (sku)
)
SELECT store_id, business_date, @monday(business_date) AS week_start, department,
       @total(sum(amount)) AS net_sales,
       @total(sum(line_cost)) AS cost,
       if(department = 'Café', sum(dishes), count(DISTINCT ticket))::BIGINT AS transactions,
       bool_or(estimated) AS cost_estimated
FROM lines
GROUP BY store_id, business_date, department
