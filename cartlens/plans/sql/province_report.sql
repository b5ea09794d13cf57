-- uses: clean_log
SELECT province,
       count(DISTINCT user_id) AS uv,
       count(*) FILTER (behavior = 'pv') AS pv,
       count(*) FILTER (behavior = 'buy') AS orders,
       round(sum(pay_amount), 2) AS gmv
FROM clean_log
GROUP BY province
ORDER BY gmv DESC, province
