-- uses: clean_log
SELECT event_date,
       count(*) AS events,
       count(*) FILTER (behavior = 'pv') AS pv,
       count(DISTINCT user_id) AS uv,
       count(*) FILTER (behavior = 'buy') AS orders,
       round(sum(pay_amount), 2) AS gmv
FROM clean_log
GROUP BY event_date
ORDER BY event_date
