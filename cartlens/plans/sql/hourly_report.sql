-- uses: clean_log
SELECT event_hour,
       count(*) FILTER (behavior = 'pv') AS pv,
       count(*) FILTER (behavior = 'buy') AS orders,
       round(sum(pay_amount), 2) AS gmv
FROM clean_log
GROUP BY event_hour
ORDER BY event_hour
