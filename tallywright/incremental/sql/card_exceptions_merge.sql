WITH found AS (
    SELECT *, md5('Card sales vs. bank|' || processor || '|' || store_id || '|' || batch_date)[:12] AS exception_id,
           if(match_status = 'missing', expected_deposit,
              if(match_status IN ('late', 'unexpected_deposit'), deposit_amount, abs(difference))) AS amount
    FROM card_reconciliation_runs
    WHERE match_status <> 'matched' AND exception_id IS NOT NULL
)
SELECT exception_id, processor, store_id, batch_date,
       min(match_status) FILTER (run = 1) AS first_type,
       @total(sum(amount) FILTER (run = 1)) AS first_amount,
       min(match_status) FILTER (run = 2) AS current_type,
       @total(sum(amount) FILTER (run = 2)) AS current_amount,
       CASE WHEN min(run) = 2 THEN 'new'
            WHEN max(run) = 1 THEN 'cleared'
            WHEN first_type = current_type AND first_amount IS NOT DISTINCT FROM current_amount THEN 'unchanged'
            ELSE 'changed' END AS state
FROM found
GROUP BY exception_id, processor, store_id, batch_date
