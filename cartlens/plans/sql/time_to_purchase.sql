-- uses: clean_log
WITH waits AS (
    SELECT category, min(second - first_view) AS wait
    FROM (SELECT *, min(second) FILTER (behavior = 'pv') OVER (PARTITION BY user_id, item_id, category) AS first_view
          FROM clean_log)
    WHERE behavior = 'buy' AND second >= first_view
    GROUP BY user_id, item_id, category
)
SELECT category,
       count(*) AS journeys,
       avg(wait) AS mean_seconds,
       list(wait ORDER BY wait)[(50 * count(*) + 99) // 100] AS p50_seconds,
       list(wait ORDER BY wait)[(90 * count(*) + 99) // 100] AS p90_seconds,
       max(wait) AS max_seconds
FROM waits
GROUP BY category
