WITH keyed(table_name, row_key, cells) AS (
    SELECT 'student_attendance_summary', student_id::VARCHAR, to_json(struct_pack(*COLUMNS(*)))
    FROM (SELECT COLUMNS(*)::VARCHAR FROM student_attendance_summary)
    UNION ALL
    SELECT 'school_monthly_attendance', concat_ws('|', school_code, month_start), to_json(struct_pack(*COLUMNS(*)))
    FROM (SELECT COLUMNS(*)::VARCHAR FROM school_monthly_attendance)
    UNION ALL
    SELECT 'diagnosis_monthly_counts', concat_ws('|', facility_id, month_start, age_group, icd10_code),
           to_json(struct_pack(*COLUMNS(*)))
    FROM (SELECT COLUMNS(*)::VARCHAR FROM diagnosis_monthly_counts)
    UNION ALL
    SELECT 'diagnosis_top_ten', concat_ws('|', facility_id, month_start, dx_rank), to_json(struct_pack(*COLUMNS(*)))
    FROM (SELECT COLUMNS(*)::VARCHAR FROM diagnosis_top_ten)
    UNION ALL
    SELECT 'flu_weekly_alerts', concat_ws('|', facility_id, week_start), to_json(struct_pack(*COLUMNS(*)))
    FROM (SELECT COLUMNS(*)::VARCHAR FROM flu_weekly_alerts)
)
SELECT table_name, row_key, column_name, cells ->> column_name AS shown
FROM (SELECT *, unnest(json_keys(cells)) AS column_name FROM keyed)
