-- uses: timed_log
SELECT event_hour, count(*) FILTER (behavior = 'pv') AS pv, count(*) FILTER (behavior = 'buy') AS orders
FROM timed_log
WHERE event_hour IS NOT NULL
GROUP BY event_hour
ORDER BY event_hour
