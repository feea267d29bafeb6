SELECT store_id, count(*) AS baskets, min(value) AS min_value, max(value) AS max_value
FROM basket_values
GROUP BY ALL
