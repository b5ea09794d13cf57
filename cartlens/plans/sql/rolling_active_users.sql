-- uses: calendar, active_days
SELECT event_date,
       count(*) FILTER (active_date = event_date) AS uv,
       count(*) FILTER (active_date = event_date AND first_date = event_date) AS new_users,
       uv - new_users AS returning_users,
       count(DISTINCT user_id) FILTER (active_date > event_date - 7) AS uv_7d,
       count(DISTINCT user_id) AS uv_30d
FROM calendar
LEFT JOIN active_days ON active_date BETWEEN event_date - 29 AND event_date
GROUP BY event_date
