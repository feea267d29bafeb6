WITH sold AS (
    SELECT store_id, sku, business_date, sum(qty) AS units FROM register_lines_clean GROUP BY ALL
), relieved AS (
    SELECT store_id, sku, movement_date AS business_date, -sum(qty) AS units
    FROM inventory_movements_clean WHERE movement_type = 'SALE' GROUP BY ALL
)
SELECT store_id, sku, business_date,
       coalesce(sold.units, 0)::BIGINT AS units_sold,
       coalesce(relieved.units, 0)::BIGINT AS units_relieved,
       units_relieved - units_sold AS difference,
       if(units_relieved = 0, 'not_relieved', if(units_sold = 0, 'not_sold', 'qty_mismatch')) AS match_status
FROM sold FULL JOIN relieved USING (store_id, sku, business_date)
WHERE store_id || sku || business_date IS NOT NULL AND difference <> 0
