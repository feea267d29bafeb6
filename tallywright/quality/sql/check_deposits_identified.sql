SELECT bank_line_id, post_date, description, amount, processor,
       ['no_store', 'no_batch_date', 'neither'][if(store_id IS NULL, 1, 0) + if(batch_date IS NULL, 2, 0)] AS reason
FROM bank_lines_parse
WHERE processor <> 'OTHER' AND reason IS NOT NULL
