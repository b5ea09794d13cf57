-- uses: clean_log
WITH RECURSIVE holdings AS (
    SELECT DISTINCT user_id, category FROM clean_log WHERE behavior = 'buy'
), everyone AS (
    SELECT count(DISTINCT user_id) AS n FROM holdings
), held(user_id, categories) AS (
    SELECT DISTINCT user_id, []::VARCHAR[] FROM holdings
    UNION ALL
    SELECT user_id, categories || [category]
    FROM held JOIN holdings USING (user_id), everyone
    WHERE coalesce(category > categories[-1], true)
    QUALIFY count(*) OVER (PARTITION BY categories, category) >= greatest(3, n / 200)
)
SELECT categories, len(categories)::INT AS set_size, count(*) AS buyers, count(*) / n AS support
FROM held, everyone
WHERE len(categories) > 0
GROUP BY categories, n
