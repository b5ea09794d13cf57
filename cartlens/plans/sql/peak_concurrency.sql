-- uses: user_sessions
WITH open_seconds AS (
    SELECT user_id, session_no, unnest(generate_series(start_ts, end_ts, INTERVAL 1 SECOND)) AS moment
    FROM user_sessions
), peaks AS (
    SELECT date_trunc('hour', moment) AS hour_start, max(visits) AS peak, sum(visits) AS seconds,
           first(moment ORDER BY visits DESC, moment) AS peak_ts
    FROM (SELECT moment, count(*) AS visits FROM open_seconds GROUP BY moment)
    GROUP BY hour_start
), touching AS (
    SELECT date_trunc('hour', moment) AS hour_start, count(DISTINCT (user_id, session_no)) AS visits
    FROM open_seconds
    GROUP BY hour_start
), all_hours AS (
    SELECT unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start FROM peaks
)
SELECT hour_start, coalesce(visits, 0) AS sessions, coalesce(peak, 0) AS peak_sessions, peak_ts,
       coalesce(seconds, 0) / 3600 AS mean_sessions
FROM all_hours LEFT JOIN peaks USING (hour_start) LEFT JOIN touching USING (hour_start)
