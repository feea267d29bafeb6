SELECT student_id, attendance_date, school_code, attendance_status, absence_type, extract_ts,
       min(extract_ts) OVER student_day AS first_extract_ts
FROM marks_with_own_status
WHERE own_status = 'valid'
WINDOW student_day AS (PARTITION BY student_id, attendance_date)
QUALIFY row_number() OVER (student_day ORDER BY extract_ts DESC, attendance_status, absence_type, school_code) = 1
