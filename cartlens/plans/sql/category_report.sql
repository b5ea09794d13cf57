-- uses: clean_log
SELECT category,
       count(*) FILTER (behavior = 'pv') AS pv,
       count(DISTINCT user_id) AS uv,
       sum(if(behavior = 'buy', quantity, 0))::BIGINT AS sales_volume,
       round(sum(pay_amount), 2) AS gmv,
       round(10000 * sales_volume / nullif(pv, 0)) / 10000 AS category_conversion_rate
FROM clean_log
GROUP BY category
ORDER BY gmv DESC, pv DESC, category
