-- uses: timed_log
SELECT row_number() OVER (ORDER BY event_date)::INT AS row_no,
       event_date::VARCHAR AS date_text,
       count(*) FILTER (behavior = 'pv') AS pv,
       count(*) FILTER (behavior = 'buy') AS orders,
       coalesce(round(sum(pay_amount), 2), 0) AS gmv
FROM timed_log
WHERE event_date IS NOT NULL
GROUP BY event_date
