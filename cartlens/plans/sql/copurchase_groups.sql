-- uses: items_bought_together
WITH RECURSIVE reached(item_id, start) AS (
    SELECT DISTINCT item_id, item_id FROM clean_log WHERE behavior = 'buy'
    UNION
    SELECT other_item_id, start FROM reached JOIN items_bought_together USING (item_id)
)
SELECT item_id, min(start) AS group_id, count(*) AS group_size FROM reached GROUP BY item_id
