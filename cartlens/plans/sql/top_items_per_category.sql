-- uses: clean_log
WITH items AS (
    SELECT category, item_id,
           count(*) FILTER (behavior = 'pv') AS pv,
           count(DISTINCT user_id) FILTER (behavior = 'buy') AS buyers,
           (sum(quantity) FILTER (behavior = 'buy'))::BIGINT AS sales_volume,
           round(sum(pay_amount) FILTER (behavior = 'buy'), 2) AS gmv
    FROM clean_log
    GROUP BY ALL
    HAVING buyers > 0
)
SELECT category,
       row_number() OVER (PARTITION BY category ORDER BY gmv DESC, sales_volume DESC, item_id)::INT AS item_rank,
       * EXCLUDE (category)
FROM items
QUALIFY item_rank <= 10
