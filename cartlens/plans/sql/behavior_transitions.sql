-- uses: clean_log
WITH steps AS (
    SELECT behavior AS from_behavior,
           lead(second) OVER timeline - second AS wait,
           if(wait <= 1800, lead(behavior) OVER timeline, 'exit') AS to_behavior
    FROM clean_log
    WHERE behavior IN ('pv', 'fav', 'cart', 'buy')
    WINDOW timeline AS (PARTITION BY user_id ORDER BY second, list_position(['pv', 'fav', 'cart', 'buy'], behavior))
)
SELECT from_behavior, to_behavior,
       count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY from_behavior) AS probability,
       avg(wait) FILTER (wait <= 1800) AS mean_seconds
FROM steps
GROUP BY from_behavior, to_behavior
