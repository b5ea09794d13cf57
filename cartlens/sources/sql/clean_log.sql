-- uses: timed_log
SELECT *, epoch(event_ts)::BIGINT AS second
FROM timed_log
WHERE COLUMNS(['event_ts', 'user_id', 'item_id', 'category', 'behavior', 'province']) IS NOT NULL
