-- uses: calendar
SELECT date_trunc('week', event_date)::DATE AS week_start,
       count(*)::INT AS days_covered,
       count(*) + lag(count(*), 1, 0) OVER (ORDER BY min(event_date)) = 14 AS is_complete
FROM calendar
GROUP BY week_start
