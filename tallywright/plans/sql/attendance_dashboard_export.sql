SELECT school_code, attendance_date, month_start, term,
       count(*) AS student_days,
       sum(is_absent)::BIGINT AS absences,
       sum(is_unexcused_absence)::BIGINT AS unexcused_absences,
       sum(is_tardy)::BIGINT AS tardies
FROM attendance_daily_fact
GROUP BY ALL
