-- uses: active_days
SELECT first_date AS cohort_date,
       (active_date - first_date)::INT AS day_offset,
       cohort_users,
       count(*) AS active_users,
       count(*) / cohort_users AS retention
FROM active_days
JOIN (SELECT first_date, count(DISTINCT user_id) AS cohort_users FROM active_days GROUP BY ALL) USING (first_date)
GROUP BY first_date, active_date, cohort_users
