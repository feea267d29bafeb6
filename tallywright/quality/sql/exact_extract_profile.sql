WITH cells AS (
    SELECT 'attendance_daily' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM attendance_daily) UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'encounters', * FROM encounters UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'retail_pos_lines', * FROM retail_pos_lines UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name,
       count(*) AS row_count,
       count(*) - count(text) AS null_count,
       count(*) FILTER (@trim(text) = '') AS blank_count,
       max(length(text))::INTEGER AS max_length,
       count(DISTINCT text) AS distinct_values
FROM cells
GROUP BY ALL
