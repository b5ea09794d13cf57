-- uses: overall_report, daily_report, category_report, province_report, hourly_report
WITH raw AS (
    SELECT count(*) FILTER (behavior = 'pv') AS pv, coalesce(round(sum(pay_amount), 2), 0) AS gmv FROM timed_log
), dropped AS (
    SELECT count(*) FILTER (behavior = 'pv') AS pv, coalesce(round(sum(pay_amount), 2), 0) AS gmv
    FROM (FROM timed_log EXCEPT ALL SELECT * EXCLUDE (second) FROM clean_log)
), reports AS (
    SELECT 'overall' AS source, sum(pv) AS pv, sum(gmv) AS gmv, count(*) AS n FROM overall_report
    UNION ALL SELECT 'daily', sum(pv), sum(gmv), count(*) FROM daily_report
    UNION ALL SELECT 'category', sum(pv), sum(gmv), count(*) FROM category_report
    UNION ALL SELECT 'province', sum(pv), sum(gmv), count(*) FROM province_report
    UNION ALL SELECT 'hourly', sum(pv), sum(gmv), count(*) FROM hourly_report
)
SELECT 'raw' AS source, pv, gmv, NULL::BOOLEAN AS balanced FROM raw
UNION ALL SELECT 'dropped', pv, gmv, NULL FROM dropped
UNION ALL
SELECT source, coalesce(reports.pv, 0)::BIGINT, coalesce(round(reports.gmv, 2), 0),
       coalesce(reports.pv, 0) = raw.pv - dropped.pv
           AND abs(coalesce(reports.gmv, 0) - raw.gmv + dropped.gmv) <= 0.01 * n + 0.02
FROM reports, raw, dropped
