WITH items AS (
    SELECT check_name, week_start, count(*) AS items_checked,
        count(*) FILTER (match_status = 'matched') AS items_matched
    FROM compared_items
    WHERE week_start IS NOT NULL
    GROUP BY ALL
)
SELECT check_name, week_start, items_checked, items_matched,
       round(@exact(items_matched / items_checked), 4)::DECIMAL(9, 4) AS match_rate,
       count(is_timing) AS exceptions,
       count(*) FILTER (NOT is_timing) AS open_exceptions,
       @total(sum(coalesce(if(is_timing, 0, amount), 0))) AS open_amount,
       @total(sum(coalesce(if(is_timing, amount, 0), 0))) AS timing_amount
FROM items LEFT JOIN exception_ledger USING (check_name, week_start)
GROUP BY ALL
