SELECT week_start, section,
       row_number() OVER (list ORDER BY list_position(['High', 'Medium', 'Low'], severity),
                                        if(is_timing, business_date - DATE '1970-01-01', -amount),
                                        exception_id, business_date, store_id, amount) AS position,
       exception_id, business_date, store_id, severity, amount,
       count(*) OVER list AS section_count,
       @total(coalesce(sum(amount) OVER list, 0)) AS section_amount,
       @total(coalesce(sum(amount) FILTER (severity = 'Low') OVER list, 0)) AS low_amount
FROM (SELECT *, if(is_timing, 'Timing', check_name) AS section FROM exception_ledger)
JOIN report_weeks USING (week_start)
WINDOW list AS (PARTITION BY week_start, section)
