-- uses: user_sessions
SELECT start_ts::DATE AS event_date,
       count(*) AS visits,
       count(*) FILTER (events = 1) / count(*) AS bounce_rate,
       count(*) FILTER (orders > 0) / count(*) AS purchase_rate,
       avg(pv) AS mean_views,
       avg(epoch(end_ts) - epoch(start_ts)) AS mean_seconds
FROM user_sessions
GROUP BY ALL
