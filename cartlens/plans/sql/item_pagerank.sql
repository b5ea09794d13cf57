-- uses: clean_log
WITH RECURSIVE steps AS (
    SELECT item_id AS source, lead(item_id) OVER timeline AS target, lead(second) OVER timeline - second AS wait
    FROM clean_log
    WHERE behavior = 'pv'
    WINDOW timeline AS (PARTITION BY user_id ORDER BY second, item_id)
), edges AS (
    SELECT source, target, count(*) / sum(count(*)) OVER (PARTITION BY source) AS share
    FROM steps
    WHERE source <> target AND wait <= 1800
    GROUP BY source, target
), scores(iteration, item_id, score) AS (
    SELECT 0, source, 1 / count(*) OVER () FROM steps GROUP BY source
    UNION ALL
    SELECT iteration + 1, item_id,
           0.15 / count(*) OVER () + 0.85 * (
               coalesce(inflow, 0) + sum(if(item_id IN (SELECT source FROM edges), 0, score)) OVER () / count(*) OVER ())
    FROM scores
    LEFT JOIN (SELECT target AS item_id, sum(score * share) AS inflow
               FROM scores JOIN edges ON source = item_id GROUP BY target) USING (item_id)
    WHERE iteration < 20
)
SELECT item_id, score FROM scores WHERE iteration = 20
