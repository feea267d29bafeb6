WITH billed AS (
    SELECT wo_number, line_no, store_id, business_date, @monday(business_date) AS week_start,
           item_code_raw, l.sku, code_was_normalized, description, qty AS qty_billed,
           (SELECT -sum(m.qty) FROM inventory_movements_clean m
            WHERE movement_type = 'AUTO_ISSUE' AND m.reference = wo_number AND m.sku = l.sku)::BIGINT AS qty_issued,
           amount, unit_cost
    FROM work_order_lines_clean l LEFT JOIN listed_products p ON p.sku = l.sku
    WHERE line_type = 'PART'
)
SELECT *,
       unnest(CASE WHEN sku IS NULL THEN {match_status: 'unmapped_part', amount_at_risk: @total(amount)}
                   WHEN qty_issued IS NULL
                       THEN {match_status: 'not_issued', amount_at_risk: @total(unit_cost * qty_billed::BIGINT)}
                   WHEN qty_issued <> qty_billed
                       THEN {match_status: 'qty_mismatch',
                           amount_at_risk: @total(unit_cost * abs(qty_issued - qty_billed))}
                   ELSE {match_status: 'matched', amount_at_risk: @total(0)} END)
FROM billed
