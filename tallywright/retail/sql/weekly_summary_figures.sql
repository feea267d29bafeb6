WITH leaders AS (
    SELECT week_start, check_name AS top_check, @total(sum(amount)) AS top_check_amount
    FROM open_exceptions
    GROUP BY week_start, check_name
    QUALIFY row_number() OVER (PARTITION BY week_start ORDER BY sum(amount) DESC, check_name) = 1
)
SELECT week_start,
       count(*) FILTER (NOT is_timing) AS open_exceptions,
       count(*) FILTER (NOT is_timing AND severity = 'High') AS high_exceptions,
       count(*) FILTER (is_timing) AS timing_exceptions,
       @total(coalesce(sum(amount) FILTER (NOT is_timing), 0)) AS open_amount,
       top_check, top_check_amount
FROM report_weeks LEFT JOIN leaders USING (week_start) LEFT JOIN exception_ledger USING (week_start)
GROUP BY ALL
