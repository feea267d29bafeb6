WITH timed AS (
    SELECT processor, store_id, amount, usual_lag,
           len([n FOR n IN range(1, post_date - batch_date + 1) IF isodow(batch_date + n::INTEGER) <= 5]) AS lag
    FROM bank_lines_parse LEFT JOIN listed_processors USING (processor)
    WHERE processor <> 'OTHER' AND store_id || batch_date || post_date IS NOT NULL
)
SELECT processor, store_id,
       count(*) AS deposits,
       count(*) FILTER (lag > usual_lag) AS slow_deposits,
       @total(coalesce(sum(amount) FILTER (lag > usual_lag), 0)) AS slow_amount,
       avg(lag) AS mean_lag,
       max(lag)::INTEGER AS max_lag
FROM timed
GROUP BY ALL
