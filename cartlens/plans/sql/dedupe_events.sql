-- uses: clean_log
SELECT event_time, user_id, item_id, category, behavior, province, price, quantity,
       count(*) AS copies, min(received_at) AS first_received_at
FROM clean_log
GROUP BY ALL
