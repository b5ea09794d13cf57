-- uses: clean_log
SELECT event_date,
       count(*) AS events,
       count(*) FILTER (delay < 0) AS early_rows,
       count(*) FILTER (delay > 7200) AS late_rows,
       count(*) FILTER (received_at::DATE > event_date) AS after_day_rows,
       list(delay ORDER BY delay)[(50 * count(*) + 99) // 100] AS p50_delay,
       list(delay ORDER BY delay)[(99 * count(*) + 99) // 100] AS p99_delay,
       max(delay) AS max_delay
FROM (SELECT *, floor((epoch_us(received_at) - epoch_us(event_ts)) / 1e6)::BIGINT AS delay FROM clean_log)
GROUP BY event_date
