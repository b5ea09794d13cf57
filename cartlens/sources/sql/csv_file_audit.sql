-- uses: csv_lines
SELECT file_name,
       bool_or(header_ok) AS header_ok,
       count(*) FILTER (is_data) AS data_lines,
       count(*) FILTER (is_blank) AS blank_lines,
       count(*) FILTER (is_data AND len(fields) < 8) AS short_lines,
       count(*) FILTER (is_data AND len(fields) > 8) AS long_lines
FROM csv_lines
GROUP BY file_name
