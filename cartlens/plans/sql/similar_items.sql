-- uses: clean_log
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY item_id) AS n
    FROM (SELECT DISTINCT user_id, item_id FROM clean_log WHERE behavior = 'buy')
)
SELECT a.item_id,
       row_number() OVER (PARTITION BY a.item_id ORDER BY count(*) * count(*) / b.n DESC, b.item_id)::INT
           AS neighbor_rank,
       b.item_id AS other_item_id,
       count(*) AS shared_buyers,
       count(*) / sqrt(a.n * b.n) AS similarity
FROM members a
JOIN members b USING (user_id)
WHERE a.item_id <> b.item_id
GROUP BY a.item_id, b.item_id, a.n, b.n
QUALIFY neighbor_rank <= 10
