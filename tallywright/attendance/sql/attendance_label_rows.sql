SELECT * EXCLUDE (own_status), if(row_number() OVER sendings = 1, own_status, 'duplicate') AS dq_status
FROM marks_with_own_status
WINDOW sendings AS (PARTITION BY student_id, attendance_date, school_code, attendance_status, absence_type
                    ORDER BY extract_ts, source_system)
