-- uses: clean_log, week_coverage
WITH active AS (SELECT DISTINCT user_id, date_trunc('week', event_date)::DATE AS week_start FROM clean_log),
this_week AS (SELECT *, week_start = min(week_start) OVER (PARTITION BY user_id) AS is_new FROM active),
last_week AS (SELECT user_id, week_start + 7 AS week_start, true AS was_active FROM active)
SELECT week_start,
       count(is_new) AS uv,
       count(*) FILTER (is_new) AS new_users,
       count(*) FILTER (NOT is_new AND was_active) AS retained_users,
       count(*) FILTER (NOT is_new AND was_active IS NULL) AS revived_users,
       count(*) FILTER (is_new IS NULL) AS lost_users,
       days_covered, is_complete
FROM this_week FULL JOIN last_week USING (user_id, week_start) JOIN week_coverage USING (week_start)
GROUP BY ALL
