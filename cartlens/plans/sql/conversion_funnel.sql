-- uses: clean_log
WITH viewed AS (
    SELECT *, min(second) FILTER (behavior = 'pv') OVER (PARTITION BY user_id, item_id, category) AS first_view
    FROM clean_log
), interested AS (
    SELECT *, min(second) FILTER (behavior IN ('fav', 'cart') AND second >= first_view)
                  OVER (PARTITION BY user_id, item_id, category) AS first_interest
    FROM viewed
    WHERE first_view IS NOT NULL
), journeys AS (
    SELECT category,
           bool_or(first_interest IS NOT NULL) AS is_interested,
           count(*) FILTER (behavior = 'buy' AND second >= first_interest) > 0 AS is_converted,
           count(*) FILTER (behavior = 'buy' AND second >= first_view) > 0 AS has_bought
    FROM interested
    GROUP BY user_id, item_id, category
)
SELECT category,
       count(*) AS viewed,
       count(*) FILTER (is_interested) AS interested,
       count(*) FILTER (is_converted) AS converted,
       count(*) FILTER (has_bought AND NOT is_converted) AS direct,
       count(*) FILTER (is_converted) / count(*) AS funnel_rate
FROM journeys
GROUP BY category
