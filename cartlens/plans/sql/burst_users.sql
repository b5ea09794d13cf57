-- uses: clean_log
WITH windows AS (
    SELECT user_id,
           count(*) OVER (PARTITION BY user_id ORDER BY second RANGE BETWEEN CURRENT ROW AND 59 FOLLOWING) AS peak_views,
           event_ts AS peak_start,
           count(*) OVER (PARTITION BY user_id) AS pv
    FROM clean_log
    WHERE behavior = 'pv'
)
FROM windows
WHERE peak_views >= 20
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY peak_views DESC, peak_start) = 1
