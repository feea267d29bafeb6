SELECT week_start, lag(week_start) OVER (ORDER BY week_start) AS prior_week
FROM weekly_scorecard
GROUP BY week_start
