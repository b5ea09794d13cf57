-- uses: calendar
WITH days AS (
    SELECT category, event_date, coalesce(round(sum(pay_amount), 2), 0) AS gmv
    FROM (SELECT DISTINCT category FROM clean_log)
    CROSS JOIN calendar
    LEFT JOIN clean_log USING (category, event_date)
    GROUP BY ALL
)
SELECT *,
       gmv / nullif(lag(gmv, 1) OVER timeline, 0) AS day_ratio,
       gmv / nullif(lag(gmv, 7) OVER timeline, 0) AS week_ratio,
       round(sum(gmv) OVER (timeline ROWS 6 PRECEDING), 2) AS gmv_7d,
       round(sum(gmv) OVER (timeline ROWS UNBOUNDED PRECEDING), 2) AS gmv_to_date
FROM days
WINDOW timeline AS (PARTITION BY category ORDER BY event_date)
