-- uses: clean_log
SELECT event_date,
       count(*) AS rows_before,
       count(*) FILTER (is_dormant) AS erased_rows,
       count(DISTINCT user_id) FILTER (is_dormant) AS erased_users,
       count(*) FILTER (NOT is_dormant) AS rows_after,
       coalesce(round(sum(pay_amount) FILTER (NOT is_dormant), 2), 0) AS gmv_after
FROM (SELECT *, max(event_date) OVER (PARTITION BY user_id) <= max(event_date) OVER () - 30 AS is_dormant
      FROM clean_log)
GROUP BY event_date
