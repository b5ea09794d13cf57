-- uses: clean_log
SELECT item_id, category, sum(quantity)::BIGINT AS sales_volume, round(sum(pay_amount), 2) AS gmv
FROM clean_log
WHERE behavior = 'buy'
GROUP BY item_id, category
ORDER BY gmv DESC, sales_volume DESC, item_id, category
LIMIT 10
