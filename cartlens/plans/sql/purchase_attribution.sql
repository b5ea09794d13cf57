-- uses: clean_log
WITH credited AS (
    SELECT *,
           count(*) FILTER (behavior <> 'buy') OVER week_before AS touches,
           max(4 * second + list_position(['pv', 'fav', 'cart'], behavior)) OVER week_before AS latest
    FROM clean_log
    WHERE behavior IN ('pv', 'fav', 'cart', 'buy')
    WINDOW week_before AS (PARTITION BY user_id, item_id ORDER BY second RANGE BETWEEN 604800 PRECEDING AND CURRENT ROW)
)
SELECT user_id, item_id, event_ts AS buy_ts, pay_amount, touches,
       coalesce(['pv', 'fav', 'cart'][latest & 3], 'direct') AS touch_behavior,
       make_timestamp((latest >> 2) * 1000000) AS touch_ts
FROM credited
WHERE behavior = 'buy'
