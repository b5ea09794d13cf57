-- uses: clean_log
SELECT category,
       coalesce(list_max(list_filter([0, 50, 100, 200, 500, 1000], lambda low: low <= price AND NOT isnan(price))), -1)
           AS band_from,
       count(DISTINCT item_id) AS item_count,
       count(*) FILTER (behavior = 'pv') AS pv,
       count(*) FILTER (behavior = 'buy') AS orders,
       coalesce(round(sum(pay_amount), 2), 0) AS gmv,
       round(10000 * orders / nullif(pv, 0)) / 10000 AS conversion_rate
FROM clean_log
GROUP BY category, band_from
