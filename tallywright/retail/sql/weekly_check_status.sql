WITH grid AS (
    SELECT week_start, check_name
    FROM report_weeks, (VALUES ('Sales vs. accounting'), ('Card sales vs. bank'), ('Cash vs. bank'),
                               ('Auto parts vs. inventory'), ('Registers vs. product master')) t(check_name)
), left_open AS (
    SELECT week_start, check_name, bool_or(severity = 'High') AS urgent FROM open_exceptions GROUP BY ALL
)
SELECT week_start, check_name,
       coalesce(c.items_checked, 0) AS items_checked,
       coalesce(c.items_matched, 0) AS items_matched,
       c.items_matched / c.items_checked AS match_rate,
       coalesce(c.open_exceptions, 0) AS open_exceptions,
       @total(coalesce(c.open_amount, 0)) AS open_amount,
       CASE WHEN urgent THEN 'Action needed' WHEN NOT urgent THEN 'Review' ELSE 'Clean' END AS status
FROM grid
LEFT JOIN weekly_check_summary c USING (week_start, check_name)
LEFT JOIN left_open USING (week_start, check_name)
