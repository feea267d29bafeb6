WITH weeks AS (
    SELECT week_start, week_start < '2026-01-05' AS early FROM report_weeks
), kinds AS (
    SELECT coalesce(e.check_name, 'ALL') AS check_name, coalesce(e.exception_type, 'ALL') AS exception_type,
           (SELECT count(*) FROM weeks WHERE early) AS weeks_before,
           (SELECT count(*) FROM weeks WHERE NOT early) AS weeks_after,
           count(*) FILTER (early) AS exceptions_before,
           count(*) FILTER (NOT early) AS exceptions_after,
           coalesce(sum(amount) FILTER (early), 0) AS amount_before,
           coalesce(sum(amount) FILTER (NOT early), 0) AS amount_after
    FROM open_exceptions e JOIN weeks USING (week_start)
    GROUP BY GROUPING SETS ((e.check_name, e.exception_type), ())
)
SELECT * EXCLUDE (amount_before, amount_after),
       amount_before / nullif(weeks_before, 0) AS weekly_amount_before,
       amount_after / nullif(weeks_after, 0) AS weekly_amount_after,
       (weekly_amount_after - weekly_amount_before) / nullif(abs(weekly_amount_before), 0) AS relative_change
FROM kinds
