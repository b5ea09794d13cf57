-- uses: calendar
WITH weekdays AS (
    SELECT weekday_no::INT AS weekday_no, count(event_date) AS dates
    FROM range(1, 8) days(weekday_no)
    LEFT JOIN calendar ON isodow(event_date) = weekday_no
    GROUP BY ALL
)
SELECT weekday_no,
       hours.event_hour::INT AS event_hour,
       count(*) FILTER (behavior = 'pv') AS pv,
       count(*) FILTER (behavior = 'buy') AS orders,
       coalesce(round(sum(pay_amount), 2), 0) AS gmv,
       count(*) FILTER (behavior = 'pv') / nullif(dates, 0) AS pv_per_day
FROM weekdays
CROSS JOIN range(24) hours(event_hour)
LEFT JOIN clean_log ON isodow(event_date) = weekday_no AND clean_log.event_hour = hours.event_hour
GROUP BY weekday_no, dates, hours.event_hour
