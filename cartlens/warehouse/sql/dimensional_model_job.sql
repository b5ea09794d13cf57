-- uses: clean_deliveries
WITH mentions AS (
    SELECT unnest(['user', 'item', 'category', 'province']) AS dimension,
           unnest([user_id, item_id, category, province]) AS member, delivery, pay_amount
    FROM clean_deliveries
)
SELECT dimension, member,
       row_number() OVER (PARTITION BY dimension ORDER BY min(delivery), member) AS surrogate_key,
       min(delivery) + 1 AS first_load,
       count(*) AS events,
       coalesce(round(sum(pay_amount), 2), 0) AS gmv
FROM mentions
GROUP BY dimension, member
