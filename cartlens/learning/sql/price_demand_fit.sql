-- uses: clean_log
WITH sales AS (
    SELECT category, ln(price) AS x, ln(sum(quantity)) AS y
    FROM clean_log
    WHERE behavior = 'buy' AND isfinite(price) AND price > 0 AND quantity > 0
    GROUP BY category, item_id, event_date, price
)
SELECT category,
       count(*) AS points,
       if(count(*) >= 10 AND count(DISTINCT x) > 1, regr_slope(y, x), NULL) AS slope,
       if(count(*) >= 10 AND count(DISTINCT x) > 1, regr_intercept(y, x), NULL) AS intercept
FROM sales
GROUP BY category
