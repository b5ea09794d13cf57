-- uses: deciding_changes
WITH starts AS (
    FROM deciding_changes
    QUALIFY (on_sale, category, price) IS DISTINCT FROM
            lag((on_sale, category, price)) OVER (PARTITION BY item_id ORDER BY changed_at)
)
SELECT item_id,
       row_number() OVER timeline::INT AS version_no,
       changed_at AS valid_from,
       lead(changed_at) OVER timeline AS valid_to,
       on_sale, category, price
FROM starts
WINDOW timeline AS (PARTITION BY item_id ORDER BY changed_at)
