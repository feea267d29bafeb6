WITH statuses AS (
    SELECT 'attendance' AS extract_name, dq_status, row_count, pct_of_rows FROM attendance_data_quality_figures
    UNION ALL
    SELECT 'encounters', dq_status, row_count, pct_of_rows FROM encounter_data_quality_figures
)
SELECT extract_name,
       coalesce(sum(row_count), 0)::BIGINT AS total_rows,
       sum(if(dq_status = 'valid', row_count, 0))::BIGINT AS valid_rows,
       total_rows - valid_rows AS rejected_rows,
       sum(if(dq_status = 'valid', NULL, pct_of_rows))::DECIMAL(6, 3) AS rejected_pct,
       (rejected_pct * 0.01)::DECIMAL(6, 5) AS rejected_fraction,
       coalesce(rejected_pct, 0) <= 2 AS passed
FROM (VALUES ('attendance'), ('encounters')) t(extract_name) LEFT JOIN statuses USING (extract_name)
GROUP BY extract_name
