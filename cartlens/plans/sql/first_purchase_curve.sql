-- uses: clean_log
WITH waits AS (
    SELECT bool_or(behavior = 'buy') AS bought,
           coalesce(min(event_date) FILTER (behavior = 'buy'), (SELECT max(event_date) FROM clean_log))
               - min(event_date) AS waited
    FROM clean_log GROUP BY user_id
), days AS (
    SELECT day_offset, count(*) AS waiting_users, count(*) FILTER (bought AND waited = day_offset) AS first_buyers
    FROM (SELECT DISTINCT waited::INTEGER AS day_offset FROM waits) JOIN waits ON waited >= day_offset
    GROUP BY day_offset
)
SELECT *, 1 - product(1 - first_buyers / waiting_users) OVER (ORDER BY day_offset) AS share_bought FROM days
