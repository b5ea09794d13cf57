-- uses: csv_rows as user_behavior, timed_log
SELECT file_name,
       line_no,
       CASE WHEN NOT header_ok THEN 'bad_header'
            WHEN event_ts IS NULL THEN 'bad_time'
            WHEN user_id IS NULL THEN 'missing_user_id'
            WHEN item_id IS NULL THEN 'missing_item_id'
            WHEN category IS NULL THEN 'missing_category'
            WHEN behavior IS NULL THEN 'missing_behavior'
            WHEN province IS NULL THEN 'missing_province' END AS reason,
       line_text
FROM timed_log
WHERE reason IS NOT NULL
