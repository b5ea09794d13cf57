-- uses: deciding_changes
SELECT item_id, change_id, changed_at, category, price, title
FROM deciding_changes
QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY changed_at DESC) = 1 AND on_sale
