-- Every cleaned row with the status that it would have if it had been sent only once.
WITH cleaned AS (
    SELECT student_id,
           @upper(a.school_code) AS school_code,
           @date(a.attendance_date) AS attendance_date,
           @upper(a.attendance_status) AS attendance_status,
           nullif(@trim(a.absence_type), '') AS absence_type,
           source_system,
           @time(a.extract_ts) AS extract_ts
    FROM attendance_daily a
)
SELECT c.*,
       CASE WHEN attendance_status NOT IN ('P', 'A', 'T') THEN 'invalid_status'
            WHEN (attendance_date IN (SELECT attendance_date FROM days_in_session)) IS NOT TRUE THEN 'non_school_day'
            WHEN r.student_id IS NULL THEN 'unknown_student'
            WHEN attendance_date < enrollment_date OR attendance_date > withdrawal_date THEN 'outside_enrollment'
            ELSE 'valid' END AS own_status
FROM cleaned c
LEFT JOIN student_roster_clean r ON r.student_id = c.student_id
