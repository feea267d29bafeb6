SELECT facility_id, a.week_start, season_start_year, flu_share, above_baseline, epiweek, ili_share, release_date
FROM flu_weekly_alerts a
LEFT JOIN surveillance_ingest s ON s.week_start = a.week_start AND s.region = 'zr'
QUALIFY row_number() OVER (PARTITION BY facility_id, a.week_start ORDER BY epiweek DESC) = 1
