WITH both_logs AS (
    SELECT *, try_strptime(event_time, '%Y-%m-%d %H:%M:%S') AS event_ts
    FROM (SELECT *, false AS is_new FROM user_behavior UNION ALL SELECT *, true FROM behavior_delta)
), cells AS (
    SELECT 'event_hour' AS column_name, is_new, NULL AS code,
           if(strftime(event_ts, '%Y-%m-%d %H:%M:%S') = event_time AND event_time >= '0001',
              hour(event_ts), NULL)::DOUBLE AS amount
    FROM both_logs
    UNION ALL SELECT 'category', is_new, category, NULL FROM both_logs
    UNION ALL SELECT 'behavior', is_new, behavior, NULL FROM both_logs
    UNION ALL SELECT 'province', is_new, province, NULL FROM both_logs
    UNION ALL SELECT 'price', is_new, NULL, if(isfinite(price), price, NULL) FROM both_logs
    UNION ALL SELECT 'quantity', is_new, NULL, quantity FROM both_logs
), counts AS (
    SELECT column_name, code, amount, count(*) FILTER (NOT is_new) AS history, count(*) FILTER (is_new) AS delta
    FROM cells
    WHERE code IS NOT NULL OR amount IS NOT NULL
    GROUP BY ALL
), gaps AS (
    SELECT *,
           history / nullif(sum(history) OVER whole, 0) - delta / nullif(sum(delta) OVER whole, 0) AS gap,
           sum(history) OVER so_far / nullif(sum(history) OVER whole, 0)
               - sum(delta) OVER so_far / nullif(sum(delta) OVER whole, 0) AS gap_so_far
    FROM counts
    WINDOW whole AS (PARTITION BY column_name), so_far AS (PARTITION BY column_name ORDER BY amount)
), distances AS (
    SELECT column_name, count(*) FILTER (history = 0) AS unseen,
           if(column_name IN ('price', 'quantity'), max(abs(gap_so_far)), sum(abs(gap)) / 2) AS distance
    FROM gaps
    GROUP BY column_name
), null_shares AS (
    SELECT column_name,
           avg((code IS NULL AND amount IS NULL)::INT) FILTER (NOT is_new) AS history_null_share,
           avg((code IS NULL AND amount IS NULL)::INT) FILTER (is_new) AS delta_null_share
    FROM cells
    GROUP BY column_name
)
SELECT column_name, history_null_share, delta_null_share, coalesce(unseen, 0) AS unseen_values, distance,
       distance IS NULL OR greatest(distance, abs(history_null_share - delta_null_share)) > 0.1 AS drifted
FROM unnest(['event_hour', 'category', 'behavior', 'province', 'price', 'quantity']) names(column_name)
LEFT JOIN null_shares USING (column_name)
LEFT JOIN distances USING (column_name)
