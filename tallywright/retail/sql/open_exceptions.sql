SELECT * REPLACE (coalesce(amount, 0) AS amount) FROM exception_ledger WHERE NOT is_timing
