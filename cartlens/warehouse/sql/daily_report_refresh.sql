-- uses: clean_deliveries
SELECT event_date,
       count(*) AS events,
       count(*) FILTER (behavior = 'pv') AS pv,
       count(DISTINCT user_id) AS uv,
       count(*) FILTER (behavior = 'buy') AS orders,
       round(sum(pay_amount), 2) AS gmv,
       CASE WHEN min(delivery) = 1 THEN 'inserted' WHEN max(delivery) = 1 THEN 'updated' ELSE 'kept' END AS status
FROM clean_deliveries
GROUP BY event_date
