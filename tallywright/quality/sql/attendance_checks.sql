WITH school AS (
    SELECT @upper(l.code) AS code, @trim(l.school_level) AS school_level FROM lookups l WHERE list_name = 'school'
), calendar AS (
    SELECT @date(l.code) AS code FROM lookups l WHERE list_name = 'calendar'
), results(rule, target, rows_checked, failures) AS (
    SELECT 'unique', 'school.code', count(*),
        (SELECT count(*) FROM (SELECT 1 FROM school GROUP BY code HAVING count(code) > 1))
    FROM school
    UNION ALL
    SELECT 'not_null', 'school.code', count(*), count(*) - count(code) FROM school
    UNION ALL
    SELECT 'unique', 'calendar.code', count(*),
        (SELECT count(*) FROM (SELECT 1 FROM calendar GROUP BY code HAVING count(code) > 1))
    FROM calendar
    UNION ALL
    SELECT 'not_null', 'calendar.code', count(*), count(*) - count(code) FROM calendar
    UNION ALL
    SELECT 'unique', 'student_roster_clean.student_id', count(*),
        (SELECT count(*) FROM (SELECT 1 FROM student_roster_clean GROUP BY student_id HAVING count(student_id) > 1))
    FROM student_roster_clean
    UNION ALL
    SELECT 'not_null', 'student_roster_clean.student_id', count(*),
        count(*) - count(student_id)
    FROM student_roster_clean
    UNION ALL
    SELECT 'unique', 'school_dimension.school_code', count(*),
        (SELECT count(*) FROM (SELECT 1 FROM school_dimension GROUP BY school_code HAVING count(school_code) > 1))
    FROM school_dimension
    UNION ALL
    SELECT 'not_null', 'school_dimension.school_code', count(*),
        count(*) - count(school_code)
    FROM school_dimension
    UNION ALL
    SELECT 'unique', 'attendance_daily_fact.attendance_key', count(*),
        (SELECT count(*) FROM (SELECT 1 FROM attendance_daily_fact
            GROUP BY attendance_key HAVING count(attendance_key) > 1))
    FROM attendance_daily_fact
    UNION ALL
    SELECT 'not_null', 'attendance_daily_fact.attendance_key', count(*),
        count(*) - count(attendance_key)
    FROM attendance_daily_fact
    UNION ALL
    SELECT 'unique', 'student_attendance_summary.student_id', count(*),
        (SELECT count(*) FROM (SELECT 1 FROM student_attendance_summary
            GROUP BY student_id HAVING count(student_id) > 1))
    FROM student_attendance_summary
    UNION ALL
    SELECT 'not_null', 'student_attendance_summary.student_id', count(*),
        count(*) - count(student_id)
    FROM student_attendance_summary
    UNION ALL
    SELECT 'unique', 'attendance_data_quality.dq_status', count(*),
        (SELECT count(*) FROM (SELECT 1 FROM attendance_data_quality_figures
            GROUP BY dq_status HAVING count(dq_status) > 1))
    FROM attendance_data_quality_figures
    UNION ALL
    SELECT 'not_null', 'attendance_data_quality.dq_status', count(*),
        count(*) - count(dq_status)
    FROM attendance_data_quality_figures
    UNION ALL
    SELECT 'not_null', 'student_roster_clean.school_code', count(*),
        count(*) - count(school_code)
    FROM student_roster_clean
    UNION ALL
    SELECT 'not_null', 'student_roster_clean.enrollment_date', count(*),
        count(*) - count(enrollment_date)
    FROM student_roster_clean
    UNION ALL
    SELECT 'not_null', 'attendance_label_rows.dq_status', count(*),
        count(*) - count(dq_status)
    FROM attendance_label_rows
    UNION ALL
    SELECT 'not_null', 'attendance_label_rows.attendance_date', count(*),
        count(*) - count(attendance_date)
    FROM attendance_label_rows
    UNION ALL
    SELECT 'not_null', 'school_monthly_attendance.attendance_rate', count(*),
        count(*) - count(attendance_rate)
    FROM school_monthly_attendance
    UNION ALL
    SELECT 'accepted', 'school.school_level', count(*),
        count(DISTINCT school_level) FILTER (school_level NOT IN ('Elementary', 'Middle', 'High'))
    FROM school
    UNION ALL
    SELECT 'accepted', 'attendance_label_rows.dq_status', count(*),
        count(DISTINCT dq_status) FILTER (
            dq_status NOT IN ('valid', 'duplicate', 'invalid_status', 'non_school_day', 'unknown_student',
                'outside_enrollment'))
    FROM attendance_label_rows
    UNION ALL
    SELECT 'accepted', 'attendance_daily_fact.attendance_status', count(*),
        count(DISTINCT attendance_status) FILTER (attendance_status NOT IN ('P', 'A', 'T'))
    FROM attendance_daily_fact
    UNION ALL
    SELECT 'parent', 'student_roster_clean.school_code', count(*),
        count(school_code) FILTER (school_code NOT IN (SELECT code FROM school))
    FROM student_roster_clean
    UNION ALL
    SELECT 'parent', 'attendance_daily_fact.student_id', count(*),
        count(student_id) FILTER (student_id NOT IN (SELECT student_id FROM students))
    FROM attendance_daily_fact
    UNION ALL
    SELECT 'range', 'student_attendance_summary.attendance_rate', count(*),
        count(*) FILTER (attendance_rate NOT BETWEEN 0 AND 1)
    FROM student_attendance_summary
    UNION ALL
    SELECT 'grain', 'school_monthly_attendance', count(*),
        (SELECT count(*) FROM (SELECT 1 FROM school_monthly_attendance
                               GROUP BY school_code, month_start HAVING count(*) > 1))
    FROM school_monthly_attendance
    UNION ALL
    SELECT 'reject_rate', 'attendance_data_quality', count(*),
        if(sum(pct_of_rows) FILTER (dq_status <> 'valid') > 2, 1, 0)
    FROM attendance_data_quality_figures
)
SELECT *, failures = 0 AS passed FROM results
