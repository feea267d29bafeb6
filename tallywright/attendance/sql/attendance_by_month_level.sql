SELECT month_start, school_level,
       sum(m.student_days)::BIGINT AS student_days,
       sum(m.absences)::BIGINT AS absences,
       1 - sum(m.absences) / sum(m.student_days) AS attendance_rate
FROM school_monthly_attendance m
WHERE school_level IS NOT NULL AND cluster IS NOT NULL
GROUP BY ALL
