-- uses: clean_log
SELECT * EXCLUDE (received_at, second) FROM clean_log
