-- uses: csv_lines
SELECT fields[1] AS event_time, fields[2] AS user_id, fields[3] AS item_id,
       fields[4] AS category, fields[5] AS behavior, fields[6] AS province,
       CASE WHEN regexp_full_match(fields[7], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            THEN try_cast(fields[7] AS DOUBLE) END AS price,
       CASE WHEN regexp_full_match(fields[8], '[+-]?\d+') THEN try_cast(fields[8] AS INT) END AS quantity,
       NULL::TIMESTAMP AS received_at, file_name, line_no, line_text, header_ok
FROM csv_lines
WHERE is_data
