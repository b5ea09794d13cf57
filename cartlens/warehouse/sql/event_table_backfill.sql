-- uses: clean_log
SELECT event_date,
       count(*) AS events,
       count(DISTINCT user_id) AS uv,
       min(event_ts) AS first_ts,
       max(event_ts) AS last_ts,
       round(sum(pay_amount), 2) AS gmv
FROM clean_log
GROUP BY event_date
