-- Two alert weeks bound a run if every week between them is an alert week too.
WITH alerts AS (
    SELECT *, row_number() OVER (PARTITION BY facility_id ORDER BY week_start) AS alert_no
    FROM flu_weekly_alerts
    WHERE above_baseline
), runs AS (
    SELECT facility_id, season_start_year, max(b.alert_no - a.alert_no + 1) AS longest
    FROM alerts a JOIN alerts b USING (facility_id, season_start_year)
    WHERE b.week_start - a.week_start = 7 * (b.alert_no - a.alert_no)
    GROUP BY ALL
)
SELECT facility_id, season_start_year,
       count(*) AS weeks,
       sum(flu_encounters)::BIGINT AS flu_encounters,
       count(*) FILTER (above_baseline) AS alert_weeks,
       min(week_start) FILTER (above_baseline) AS first_alert_week,
       max(week_start) FILTER (above_baseline) AS last_alert_week,
       coalesce(max(longest), 0) AS longest_alert_run,
       first(week_start ORDER BY flu_share DESC, week_start) AS peak_week,
       max(flu_share) AS peak_share
FROM flu_weekly_alerts LEFT JOIN runs USING (facility_id, season_start_year)
GROUP BY ALL
