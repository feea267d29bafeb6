WITH entries AS (
    SELECT store_id, sku, movement_date AS day, qty,
           if(movement_type IN ('RECEIPT', 'SALE', 'AUTO_ISSUE'), movement_type, 'other') AS kind
    FROM inventory_movements_clean
    UNION ALL
    SELECT store_id, sku, business_date, qty, 'billed' FROM register_lines_clean
    UNION ALL
    SELECT store_id, sku, business_date, qty, 'billed' FROM work_order_lines_clean WHERE line_type = 'PART'
), weeks AS (
    SELECT store_id, sku, @monday(day) AS week_start,
           sum(if(kind = 'RECEIPT', qty, 0))::BIGINT AS received,
           -sum(if(kind = 'SALE', qty, 0))::BIGINT AS sold,
           -sum(if(kind = 'AUTO_ISSUE', qty, 0))::BIGINT AS issued,
           sum(if(kind = 'other', qty, 0))::BIGINT AS adjusted,
           sum(if(kind = 'billed', qty, 0))::BIGINT AS billed
    FROM entries
    WHERE store_id || sku || day || qty IS NOT NULL
    GROUP BY ALL
), rolled AS (
    SELECT *, (sum(received + adjusted - sold - issued) OVER so_far)::BIGINT AS closing_units,
           (sum(billed - sold - issued) OVER so_far)::BIGINT AS overstated_units
    FROM weeks
    WINDOW so_far AS (PARTITION BY store_id, sku ORDER BY week_start)
)
SELECT store_id, sku, week_start,
       lag(closing_units, 1, 0) OVER (PARTITION BY store_id, sku ORDER BY week_start) AS opening_units,
       received, sold, issued, adjusted, closing_units, billed, overstated_units,
       @total(overstated_units * unit_cost) AS overstated_cost
FROM rolled LEFT JOIN listed_products USING (sku)
