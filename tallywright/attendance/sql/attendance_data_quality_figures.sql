SELECT dq_status,
       count(*) AS row_count,
       round(@exact(100 * count(*) / (SELECT count(*) FROM attendance_daily)), 3)::DECIMAL(6, 3) AS pct_of_rows,
       if(dq_status = 'valid', NULL,
          row_number() OVER (PARTITION BY dq_status = 'valid' ORDER BY count(*) DESC, dq_status))::INTEGER
              AS reject_rank
FROM attendance_label_rows
GROUP BY dq_status
