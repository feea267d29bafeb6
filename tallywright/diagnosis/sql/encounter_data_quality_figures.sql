SELECT dq_status,
       count(*) AS row_count,
       count(*) FILTER (code_was_normalized) AS codes_normalized,
       round(@exact(100 * count(*) / (SELECT count(*) FROM encounters)), 3)::DECIMAL(6, 3) AS pct_of_rows
FROM encounter_label_rows
GROUP BY dq_status
