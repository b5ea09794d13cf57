-- uses: clean_log, deciding_changes
SELECT user_id, buy.item_id, event_ts AS buy_ts, buy.price, listing.price AS list_price,
       CASE WHEN on_sale IS NULL THEN 'unlisted'
            WHEN NOT on_sale THEN 'withdrawn'
            WHEN coalesce(isnan(buy.price) OR isnan(listing.price), true) THEN 'no_price'
            WHEN buy.price < listing.price THEN 'below'
            WHEN buy.price > listing.price THEN 'above' ELSE 'equal' END AS status
FROM (FROM clean_log WHERE behavior = 'buy') buy
ASOF LEFT JOIN deciding_changes listing ON buy.item_id = listing.item_id AND event_ts >= changed_at
