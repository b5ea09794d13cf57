-- uses: clean_log
SELECT category,
       count(DISTINCT user_id) AS buyers,
       count(DISTINCT user_id) FILTER (gap IS NOT NULL) AS repeat_buyers,
       repeat_buyers / buyers AS repurchase_rate,
       avg(gap) AS mean_gap_days
FROM (SELECT *, event_date - lag(event_date) OVER (PARTITION BY category, user_id ORDER BY event_date) AS gap
      FROM (SELECT DISTINCT category, user_id, event_date FROM clean_log WHERE behavior = 'buy'))
GROUP BY category
