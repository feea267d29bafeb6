WITH issued AS (
    SELECT reference AS wo_number, sku, min(m.store_id) AS store_id, min(movement_date) AS first_issued,
           -sum(qty)::BIGINT AS qty_issued
    FROM inventory_movements_clean m
    WHERE movement_type = 'AUTO_ISSUE' AND reference IS NOT NULL AND sku IS NOT NULL
    GROUP BY ALL
), billed AS (
    SELECT wo_number, sku, sum(qty)::BIGINT AS qty FROM work_order_lines_clean WHERE line_type = 'PART' GROUP BY ALL
)
SELECT issued.*, coalesce(qty, 0) AS qty_billed,
       @total((qty_issued - qty_billed) * unit_cost) AS cost_unbilled,
       wo_number IN (SELECT wo_number FROM billed WHERE sku IS NULL) AS has_unmapped_part
FROM issued LEFT JOIN billed USING (wo_number, sku) LEFT JOIN listed_products USING (sku)
WHERE qty_issued > qty_billed AND qty_issued > 0
