-- Every archived line with its fields, its role in the file and the verdict on the file's header.
WITH split AS (
    SELECT *,
           trim(line_text, ' ') = '' AS is_blank,
           line_no = min(line_no) FILTER (NOT is_blank) OVER (PARTITION BY file_name) AS is_header,
           list_transform(
               regexp_extract_all(
                   CASE WHEN is_header THEN ltrim(line_text, chr(65279)) ELSE line_text END || ',',
                   '("(?:[^"\\]|\\.)*"|[^,]*),', 1),
               lambda field: nullif(CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '\"', '"')
                                         ELSE field END, '')) AS fields
    FROM behavior_lines
)
SELECT *,
       NOT is_blank AND NOT is_header AS is_data,
       bool_or(coalesce(is_header, false) AND list_transform(fields, lambda field: lower(field)) IS NOT DISTINCT FROM
               ['event_time', 'user_id', 'item_id', 'category', 'behavior', 'province', 'price', 'quantity'])
           OVER (PARTITION BY file_name) AS header_ok
FROM split
