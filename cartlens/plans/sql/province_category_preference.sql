-- uses: clean_log
SELECT *,
       orders / sum(orders) OVER (PARTITION BY province) AS province_share,
       sum(orders) OVER (PARTITION BY category) / sum(orders) OVER () AS national_share,
       province_share / national_share AS preference
FROM (SELECT province, category, count(*) AS orders FROM clean_log WHERE behavior = 'buy' GROUP BY ALL)
