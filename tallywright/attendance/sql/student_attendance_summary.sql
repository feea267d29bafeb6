WITH counted AS (
    SELECT r.student_id, r.school_code, school_name, school_level, grade_level, grade_order,
           enrollment_date, withdrawal_date,
           count(f.student_id) AS days_enrolled,
           count(*) FILTER (attendance_status <> 'A') AS days_present,
           count(*) FILTER (attendance_status = 'A') AS days_absent,
           count(*) FILTER (attendance_status = 'T') AS days_tardy,
           count(*) FILTER (is_unexcused_absence = 1) AS days_unexcused
    FROM student_roster_clean r
    JOIN school_dimension s ON s.school_code = r.school_code
    LEFT JOIN attendance_daily_fact f ON f.student_id = r.student_id
    GROUP BY ALL
)
SELECT *,
       round(@exact(days_absent / nullif(days_enrolled, 0)), 4)::DECIMAL(9, 4) AS absence_rate,
       round(@exact(days_present / nullif(days_enrolled, 0)), 4)::DECIMAL(9, 4) AS attendance_rate,
       CASE WHEN days_enrolled < 20 THEN 'Insufficient days'
            WHEN days_absent * 20 < days_enrolled THEN 'Satisfactory (<5%)'
            WHEN days_absent * 10 < days_enrolled THEN 'At risk (5-10%)'
            WHEN days_absent * 5 < days_enrolled THEN 'Chronic (10-20%)'
            ELSE 'Severe (20%+)' END AS absence_tier,
       if(days_enrolled = 0, NULL, days_enrolled BETWEEN 20 AND days_absent * 10) AS is_chronically_absent
FROM counted
