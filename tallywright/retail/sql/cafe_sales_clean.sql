SELECT (SELECT min(store_id) FROM store_xref WHERE cafe_location = @lower(location)) AS store_id,
       @us_date(s.business_date) AS business_date,
       @upper(s.shift) AS shift,
       @upper(dish.item_code) AS item_code,
       @upper(dish.item_code) <> dish.item_code AS code_was_normalized,
       @trim(dish.item_name) AS item_name,
       @int(dish.qty_sold) AS qty_sold,
       @money(dish.gross_sales) AS net_sales,
       @fraction(m.food_cost_pct) AS food_cost_pct
FROM (SELECT location, business_date, shift, unnest(item_sales) AS dish FROM cafe_shifts) s
LEFT JOIN lookups m ON m.list_name = 'menu' AND m.code = @upper(dish.item_code)
