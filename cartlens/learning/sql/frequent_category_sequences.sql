-- uses: clean_log
WITH RECURSIVE purchases AS (
    SELECT DISTINCT user_id, category, event_date FROM clean_log WHERE behavior = 'buy'
), everyone AS (
    SELECT count(DISTINCT user_id) AS n FROM purchases
), followed(user_id, categories, reached_on) AS (
    SELECT DISTINCT user_id, []::VARCHAR[], DATE '-infinity' FROM purchases
    UNION ALL
    SELECT user_id, categories || [category], min(event_date)
    FROM followed JOIN purchases USING (user_id), everyone
    WHERE event_date > reached_on
    GROUP BY user_id, categories, category, n
    QUALIFY count(*) OVER (PARTITION BY categories, category) >= greatest(3, n / 100)
)
SELECT categories, count(*) AS buyers, count(*) / n AS support
FROM followed, everyone
WHERE len(categories) > 1
GROUP BY categories, n
