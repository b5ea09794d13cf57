-- uses: clean_log
WITH days AS (
    SELECT category, event_date, count(*) FILTER (behavior = 'pv') AS pv
    FROM (SELECT DISTINCT category FROM clean_log)
    CROSS JOIN (SELECT DISTINCT event_date FROM clean_log)
    LEFT JOIN clean_log USING (category, event_date)
    GROUP BY ALL
), typical AS (
    SELECT category, median(pv::DOUBLE) AS median_pv, mad(pv::DOUBLE) AS mad FROM days GROUP BY category
)
SELECT *, (pv - median_pv) / mad AS score
FROM days
JOIN typical USING (category)
WHERE mad > 0 AND abs(score) > 5
