-- Register lines with unrounded tax, and workshop bills with rounded tax, of known stores.
WITH rates AS (SELECT store_id, (1 + @rate(sales_tax_rate))::DECIMAL(20, 6) AS factor FROM store_xref)
SELECT store_id, business_date, tender_type, line_amount * factor AS gross
FROM register_lines_clean JOIN rates USING (store_id)
UNION ALL
SELECT store_id, business_date, if(is_card, 'CARD', 'CASH'), round(sum(amount * factor), 2)::DECIMAL(30, 8)
FROM work_order_lines_clean JOIN rates USING (store_id)
WHERE is_card IS NOT NULL
GROUP BY store_id, business_date, is_card, wo_number
