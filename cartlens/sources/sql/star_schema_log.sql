-- uses: star_schema_events
SELECT strftime(event_ts, '%Y-%m-%d %H:%M:%S') AS event_time, * EXCLUDE (event_ts), event_ts AS received_at
FROM star_schema_events
