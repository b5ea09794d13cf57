-- uses: report_receipts
SELECT report, file_format, 1 AS data_files, column_names, row_count, gmv_total
FROM report_receipts, unnest(['parquet', 'csv']) formats(file_format)
