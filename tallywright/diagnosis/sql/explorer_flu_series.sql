SELECT facility_id, baseline_share,
       list(struct_pack(week_start, total_encounters, flu_encounters, flu_share, above_baseline, season_start_year)
            ORDER BY week_start) AS weeks
FROM flu_weekly_alerts
GROUP BY ALL
