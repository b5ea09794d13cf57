-- uses: clean_log
WITH dated AS (
    SELECT *, date_trunc('week', min(event_date) OVER (PARTITION BY user_id))::DATE AS cohort_week FROM clean_log
), weeks AS (
    SELECT cohort_week,
           ((event_date - cohort_week) // 7)::INT AS week_offset,
           count(DISTINCT user_id) AS active_users,
           count(DISTINCT user_id) FILTER (behavior = 'buy') AS buyers,
           coalesce(round(sum(pay_amount), 2), 0) AS gmv
    FROM dated
    GROUP BY ALL
)
SELECT *, round(sum(gmv) OVER (PARTITION BY cohort_week ORDER BY week_offset), 2) / cohort_users AS value_per_user
FROM weeks
JOIN (SELECT cohort_week, count(DISTINCT user_id) AS cohort_users FROM dated GROUP BY ALL) USING (cohort_week)
