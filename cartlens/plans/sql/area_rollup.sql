-- uses: clean_log
SELECT CASE grouping(area, province) WHEN 0 THEN 'province' WHEN 1 THEN 'area' ELSE 'total' END AS tier,
       area, province,
       count(DISTINCT user_id) AS uv,
       count(*) FILTER (behavior = 'pv') AS pv,
       count(*) FILTER (behavior = 'buy') AS orders,
       round(sum(pay_amount), 2) AS gmv
FROM clean_log
LEFT JOIN provinces USING (province)
GROUP BY ROLLUP (area, province)
HAVING count(*) > 0
