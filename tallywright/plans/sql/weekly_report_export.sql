SELECT week_start,
       row_number() OVER (PARTITION BY week_start
                          ORDER BY is_timing, list_position(['High', 'Medium', 'Low'], severity), amount DESC,
                                   exception_id, check_name, business_date, store, department) AS line_no,
       exception_id, severity, check_name, business_date, store, department, amount, is_timing
FROM exception_ledger JOIN report_weeks USING (week_start)
