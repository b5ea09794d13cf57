-- uses: overall_report, daily_report, category_report, province_report, hourly_report, top_items_report
SELECT report, column_names, row_count, coalesce(round(gmv, 2), 0) AS gmv_total
FROM (SELECT 'overall', 'total_events,pv,uv,buy_events,sales_volume,gmv,buy_conversion_rate', count(*), sum(gmv)
      FROM overall_report
      UNION ALL SELECT 'daily', 'event_date,events,pv,uv,orders,gmv', count(*), sum(gmv) FROM daily_report
      UNION ALL SELECT 'category', 'category,pv,uv,sales_volume,gmv,category_conversion_rate', count(*), sum(gmv)
      FROM category_report
      UNION ALL SELECT 'province', 'province,uv,pv,orders,gmv', count(*), sum(gmv) FROM province_report
      UNION ALL SELECT 'hourly', 'event_hour,pv,orders,gmv', count(*), sum(gmv) FROM hourly_report
      UNION ALL SELECT 'top_items', 'item_id,category,sales_volume,gmv', count(*), sum(gmv) FROM top_items_report
     ) receipts(report, column_names, row_count, gmv)
