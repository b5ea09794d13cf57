-- uses: clean_log
WITH items AS (
    SELECT category, item_id,
           count(DISTINCT user_id) FILTER (age < 7) AS viewers,
           count(DISTINCT user_id) FILTER (age BETWEEN 7 AND 13) AS previous_viewers,
           sqrt((viewers - previous_viewers) ** 2 / (viewers + previous_viewers)) AS score
    FROM (SELECT *, max(event_date) OVER () - event_date AS age FROM clean_log WHERE behavior = 'pv')
    GROUP BY category, item_id
    HAVING viewers > previous_viewers
)
SELECT category,
       row_number() OVER (PARTITION BY category ORDER BY score DESC, item_id)::INT AS item_rank,
       item_id, viewers, previous_viewers, score
FROM items
QUALIFY item_rank <= 10
