SELECT student_id || '|' || attendance_date AS attendance_key,
       student_id, school_code, attendance_date,
       date_trunc('month', attendance_date)::DATE AS month_start,
       term, school_year, attendance_status,
       MAP {'P': 'Present', 'A': 'Absent', 'T': 'Tardy'}[attendance_status] AS attendance_status_desc,
       absence_type,
       (attendance_status = 'P')::INTEGER AS is_present,
       (attendance_status = 'A')::INTEGER AS is_absent,
       (attendance_status = 'T')::INTEGER AS is_tardy,
       CASE WHEN attendance_status <> 'A' OR absence_type <> 'Unexcused' THEN 0
            WHEN attendance_status || absence_type IS NOT NULL THEN 1 END AS is_unexcused_absence
FROM attendance_label_rows
JOIN days_in_session USING (attendance_date)
WHERE dq_status = 'valid'
