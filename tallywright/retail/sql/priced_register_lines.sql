SELECT l.*, price, unit_price <> price AS off_price, @total((unit_price - price) * qty::BIGINT) AS impact
FROM register_lines_clean l
LEFT JOIN price_periods p ON p.sku = l.sku AND business_date >= effective_from AND business_date <= effective_to
