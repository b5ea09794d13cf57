-- uses: clean_log, item_dimension_upsert
SELECT item_id, listing.category, listing.price AS list_price,
       count(*) FILTER (in_period AND behavior = 'pv') AS pv,
       count(*) FILTER (in_period AND behavior = 'cart') AS carts,
       max(event_date) FILTER (behavior = 'buy') AS last_buy_date
FROM item_dimension_upsert listing
LEFT JOIN (SELECT *, event_date > max(event_date) OVER () - 30 AS in_period FROM clean_log) USING (item_id)
GROUP BY item_id, listing.category, listing.price
HAVING count(*) FILTER (in_period AND behavior = 'buy') = 0
