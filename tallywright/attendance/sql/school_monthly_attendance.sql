SELECT s.* EXCLUDE (students_enrolled), month_start,
       strftime(month_start, '%b %Y') AS month_label,
       count(DISTINCT attendance_date) AS school_days,
       count(DISTINCT student_id) AS students,
       count(*) AS student_days,
       sum(is_absent)::BIGINT AS absences,
       sum(is_unexcused_absence)::BIGINT AS unexcused_absences,
       sum(is_tardy)::BIGINT AS tardies,
       round(@exact(1 - sum(is_absent) / count(*)), 4)::DECIMAL(9, 4) AS attendance_rate
FROM school_dimension s
JOIN attendance_daily_fact f ON f.school_code = s.school_code
GROUP BY ALL
