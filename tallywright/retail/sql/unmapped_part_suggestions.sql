WITH mistyped AS (
    SELECT part_key, count(*) AS lines, @total(sum(amount)) AS amount
    FROM work_order_lines_clean
    WHERE line_type = 'PART' AND sku IS NULL AND part_key <> ''
    GROUP BY ALL
), nearest AS (
    SELECT m.*, levenshtein(m.part_key, p.part_key)::INTEGER AS distance, p.part_key AS candidate, p.sku
    FROM mistyped m LEFT JOIN listed_part_numbers p ON p.part_key <> '' AND levenshtein(m.part_key, p.part_key) <= 2
    QUALIFY rank() OVER (PARTITION BY m.part_key ORDER BY distance) = 1
)
SELECT part_key, lines, amount, distance,
       count(candidate) AS candidates, min(candidate) AS suggested_key, arg_min(sku, candidate) AS suggested_sku
FROM nearest
GROUP BY ALL
