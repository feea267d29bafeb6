WITH lines AS (
    SELECT *, count(*) AS n FROM retail_pos_lines GROUP BY ALL
), postings AS (
    SELECT *, count(*) AS n FROM gl_journal GROUP BY ALL
), moves AS (
    SELECT *, count(*) AS n FROM inventory_movements GROUP BY ALL
), records AS (
    SELECT 'retail_pos_lines' AS table_name,
           (SELECT min(store_id) FROM store_xref WHERE retail_store_no = @trim(store_no)) AS store_id,
           (@time(txn_ts))::DATE AS business_date, txn_id AS item, min(n) AS copies, count(*) AS size,
           sum(@money(line_amount)) AS amount, sum(@int(qty)) AS units
    FROM lines
    GROUP BY txn_id, store_no, txn_ts
    HAVING count(*) > 1
    UNION ALL
    SELECT 'gl_journal', (SELECT min(store_id) FROM store_xref WHERE gl_entity = @trim(entity)),
           @compact_date(posting_date), account, n, 1, @money(credit) - @money(debit), NULL
    FROM postings
    UNION ALL
    SELECT 'inventory_movements', (SELECT min(store_id) FROM store_xref WHERE retail_store_no = @trim(location)),
           @date(movement_date), item_no, n, 1, NULL, @int(qty)
    FROM moves
)
SELECT table_name, store_id, business_date, item, copies, (copies - 1) * size AS excess_rows,
       @total((copies - 1) * amount) AS excess_amount, ((copies - 1) * units)::BIGINT AS excess_units
FROM records
WHERE copies > 1
