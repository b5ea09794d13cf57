-- uses: clean_log, week_coverage
WITH compared AS (
    SELECT category,
           date_trunc('week', event_date)::DATE + shift AS week_start,
           coalesce(round(sum(pay_amount) FILTER (shift = 7), 2), 0) AS previous_gmv,
           coalesce(round(sum(pay_amount) FILTER (shift = 0), 2), 0) AS gmv,
           coalesce(count(DISTINCT user_id) FILTER (shift = 0)
                    / nullif(count(DISTINCT user_id) FILTER (shift = 7), 0), 0) AS user_growth,
           coalesce(count(DISTINCT user_id) FILTER (shift = 0 AND behavior = 'buy')
                    / nullif(count(DISTINCT user_id) FILTER (shift = 7 AND behavior = 'buy'), 0), 0) AS buyer_growth
    FROM clean_log, unnest([0, 7]) shifts(shift)
    GROUP BY category, week_start
)
SELECT category, week_start, previous_gmv,
       previous_gmv * user_growth - previous_gmv AS audience_effect,
       previous_gmv * buyer_growth - previous_gmv * user_growth AS conversion_effect,
       gmv - previous_gmv * buyer_growth AS spend_effect,
       gmv, days_covered, is_complete
FROM compared JOIN week_coverage USING (week_start)
QUALIFY week_start > min(week_start) OVER ()
