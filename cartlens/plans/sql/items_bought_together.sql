-- uses: clean_log
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY item_id) AS n
    FROM (SELECT DISTINCT user_id, event_date, item_id FROM clean_log WHERE behavior = 'buy')
)
SELECT a.item_id, b.item_id AS other_item_id,
       count(*) AS baskets,
       count(*) / a.n AS confidence,
       confidence / (b.n / (SELECT count(DISTINCT (user_id, event_date)) FROM members)) AS lift
FROM members a
JOIN members b USING (user_id, event_date)
WHERE a.item_id <> b.item_id
GROUP BY a.item_id, b.item_id, a.n, b.n
HAVING count(*) >= 2
