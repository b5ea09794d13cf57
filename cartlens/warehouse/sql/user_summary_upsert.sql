-- uses: clean_deliveries
SELECT user_id,
       min(event_ts) AS first_ts,
       max(event_ts) AS last_ts,
       count(*) AS events,
       count(*) FILTER (behavior = 'buy') AS orders,
       coalesce(round(sum(pay_amount), 2), 0) AS gmv,
       first(province ORDER BY event_ts DESC, province) AS last_province
FROM clean_deliveries
GROUP BY user_id
