-- uses: clean_log
SELECT DISTINCT user_id, event_date AS active_date, min(event_date) OVER (PARTITION BY user_id) AS first_date
FROM clean_log
