-- uses: clean_log
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY user_id) AS n
    FROM (SELECT DISTINCT user_id, item_id FROM clean_log WHERE behavior = 'pv')
    QUALIFY n >= 5
)
SELECT a.user_id AS user_a, b.user_id AS user_b,
       count(*) AS shared_items,
       count(*) / (a.n + b.n - count(*)) AS jaccard
FROM members a
JOIN members b USING (item_id)
WHERE a.user_id < b.user_id
GROUP BY a.user_id, b.user_id, a.n, b.n
HAVING jaccard >= 0.5
