WITH counts AS (
    SELECT column_name, value, count(*) AS n
    FROM (SELECT event_time, user_id, item_id, category, behavior, province,
                 (price + 0)::VARCHAR AS price, quantity::VARCHAR AS quantity
          FROM user_behavior)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    GROUP BY ALL
)
SELECT column_name,
       coalesce(sum(n), 0)::BIGINT AS row_count,
       coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS null_count,
       count(value) AS distinct_count,
       coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_count,
       if(column_name IN ('price', 'quantity'), NULL,
          coalesce(sum(n) FILTER (value LIKE ' %' OR value LIKE '% '), 0))::BIGINT AS padded_count,
       if(column_name IN ('price', 'quantity'), NULL, max(length(value)))::INT AS max_length
FROM unnest(['event_time', 'user_id', 'item_id', 'category', 'behavior', 'province', 'price', 'quantity'])
         names(column_name)
LEFT JOIN counts USING (column_name)
GROUP BY column_name
