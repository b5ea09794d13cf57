-- uses: clean_log
WITH outcomes AS (
    SELECT *,
           CASE WHEN bool_or(behavior = 'buy') OVER next_day THEN 'bought'
                WHEN second + 86400 > max(second) OVER () THEN 'pending' ELSE 'abandoned' END AS outcome
    FROM clean_log
    WINDOW next_day AS (PARTITION BY user_id, item_id ORDER BY second RANGE BETWEEN CURRENT ROW AND 86400 FOLLOWING)
)
SELECT event_date, category,
       count(*) AS carts,
       count(*) FILTER (outcome = 'bought') AS bought,
       count(*) FILTER (outcome = 'pending') AS pending,
       count(*) FILTER (outcome = 'abandoned') AS abandoned,
       coalesce(round(sum(price * quantity) FILTER (outcome = 'abandoned'), 2), 0) AS abandoned_value
FROM outcomes
WHERE behavior = 'cart'
GROUP BY event_date, category
