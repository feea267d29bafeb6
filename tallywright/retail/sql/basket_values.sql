SELECT s.store AS store_id, txn_id, @total(sum(line_amount)) AS value
FROM register_lines_clean l, unnest([l.store_id, 'ALL']) s(store)
WHERE l.store_id IS NOT NULL AND line_amount IS NOT NULL
GROUP BY s.store, l.store_id, txn_id
