-- The clean rows of the log, as delivery 0, and of the next delivery, as delivery 1.
SELECT *,
       try_strptime(event_time, '%Y-%m-%d %H:%M:%S') AS event_ts,
       event_ts::DATE AS event_date,
       CASE WHEN behavior = 'buy' THEN price * quantity ELSE 0 END AS pay_amount
FROM (SELECT *, 0 AS delivery FROM user_behavior UNION ALL SELECT *, 1 FROM behavior_delta)
WHERE strftime(event_ts, '%Y-%m-%d %H:%M:%S') = event_time AND event_time >= '0001'
  AND COLUMNS(['user_id', 'item_id', 'category', 'behavior', 'province']) IS NOT NULL
