-- uses: star_schema_log as user_behavior, category_report
FROM category_report
