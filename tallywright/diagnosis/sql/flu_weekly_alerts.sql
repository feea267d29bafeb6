WITH summers AS (
    SELECT facility_id, greatest(0.01, avg(share) + if(count(*) = 1, 0, 2 * stddev_samp(share))) AS baseline
    FROM weekly_flu_shares
    WHERE month(week_start) IN (6, 7, 8, 9)
    GROUP BY ALL
)
SELECT facility_id, week_start, total_encounters, flu_encounters,
       round(@exact(share), 4)::DECIMAL(9, 4) AS flu_share,
       round(@exact(baseline), 4)::DECIMAL(9, 4) AS baseline_share,
       @exact(share) > @exact(baseline) AS above_baseline,
       (year(week_start + 3) - (month(week_start + 3) < 10)::INTEGER)::INTEGER AS season_start_year
FROM weekly_flu_shares JOIN summers USING (facility_id)
