-- uses: report_receipts
SELECT 'ads_' || report AS table_name, true AS is_external, column_names, row_count, gmv_total FROM report_receipts
