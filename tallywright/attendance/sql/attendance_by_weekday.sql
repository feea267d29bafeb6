SELECT (isodow(attendance_date) % 7)::INTEGER AS dow,
       dayname(attendance_date) AS weekday,
       count(*) AS student_days,
       sum(is_absent)::BIGINT AS absences,
       1 - sum(is_absent) / count(*) AS attendance_rate
FROM attendance_daily_fact JOIN school_dimension USING (school_code)
WHERE school_level IS NOT NULL AND cluster IS NOT NULL
GROUP BY ALL
