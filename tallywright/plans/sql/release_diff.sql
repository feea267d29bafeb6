WITH early_marks AS MATERIALIZED (
    SELECT * FROM attendance_daily WHERE @time(extract_ts) < DATE '2026-03-01'
), early_visits AS MATERIALIZED (
    SELECT * FROM encounters WHERE @time(extract_ts) < DATE '2026-03-01'
), compared AS (
    SELECT table_name, row_key, column_name, old.shown AS old_value, new.shown AS new_value,
           CASE WHEN old.row_key IS NULL THEN 'added' WHEN new.row_key IS NULL THEN 'removed'
                ELSE 'changed' END AS change
    FROM summary_cells[attendance_daily := early_marks, encounters := early_visits] AS old
    FULL JOIN summary_cells AS new USING (table_name, row_key, column_name)
)
SELECT table_name, row_key, column_name, change, old_value, new_value
FROM compared
WHERE change = 'changed' AND old_value IS DISTINCT FROM new_value
UNION
SELECT table_name, row_key, NULL, change, NULL, NULL FROM compared WHERE change <> 'changed'
