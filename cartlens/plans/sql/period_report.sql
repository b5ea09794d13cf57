-- uses: clean_log
SELECT grain,
       date_trunc(grain, event_date)::DATE AS period_start,
       count(DISTINCT event_date)::INT AS active_days,
       count(*) FILTER (behavior = 'pv') AS pv,
       count(DISTINCT user_id) AS uv,
       count(*) FILTER (behavior = 'buy') AS orders,
       count(DISTINCT user_id) FILTER (behavior = 'buy') AS buyers,
       round(sum(pay_amount), 2) AS gmv,
       gmv / nullif(buyers, 0) AS gmv_per_buyer
FROM clean_log, unnest(['week', 'month']) grains(grain)
GROUP BY grain, period_start
