SELECT @sku(p.sku) AS sku, @trim(p.category) AS category, @money(p.unit_cost) AS unit_cost, price_book
FROM products p
QUALIFY row_number() OVER (PARTITION BY @sku(p.sku) ORDER BY p.sku) = 1
