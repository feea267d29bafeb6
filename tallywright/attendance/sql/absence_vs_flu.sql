WITH weeks AS (
    SELECT school_level, @sunday(attendance_date) AS week_start,
           count(*) AS student_days,
           count(*) FILTER (attendance_status = 'A') AS absences,
           count(*) FILTER (attendance_status = 'A') / count(*) AS absence_rate
    FROM attendance_daily_fact JOIN school_dimension USING (school_code)
    GROUP BY ALL
)
SELECT w.*, flu_share, above_baseline,
       nullif(corr(absence_rate, flu_share) OVER (PARTITION BY school_level), 'NaN'::DOUBLE) AS correlation
FROM weeks w
LEFT JOIN flu_weekly_alerts f ON f.week_start = w.week_start AND f.facility_id = 'ALL'
