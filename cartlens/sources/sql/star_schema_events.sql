SELECT ts AS event_ts,
       user_id::VARCHAR AS user_id,
       p_partkey::VARCHAR AS item_id,
       p_type AS category,
       CASE event_type WHEN 'view' THEN 'pv' WHEN 'click' THEN 'cart' WHEN 'signup' THEN 'fav'
                       WHEN 'purchase' THEN 'buy' ELSE event_type END AS behavior,
       n_name AS province,
       value AS price,
       (1 + p_partkey % 5)::INT AS quantity
FROM events
JOIN part ON p_partkey = try_cast(CASE WHEN json_valid(props) THEN props ->> '$.k' END AS BIGINT)
JOIN customer ON c_custkey = user_id
JOIN nation ON n_nationkey = c_nationkey
WHERE ts IS NOT NULL AND event_type IS NOT NULL AND p_type IS NOT NULL
