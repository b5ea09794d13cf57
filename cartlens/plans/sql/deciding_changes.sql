-- Per item and instant, the change that counts.
SELECT * REPLACE (make_timestamp(epoch_us(changed_at)) AS changed_at)
FROM item_listings
QUALIFY row_number() OVER (PARTITION BY item_id, changed_at ORDER BY change_id DESC) = 1
