-- uses: clean_log
SELECT count(*) AS total_events,
       sum((behavior = 'pv')::INT)::BIGINT AS pv,
       count(DISTINCT user_id) AS uv,
       sum((behavior = 'buy')::INT)::BIGINT AS buy_events,
       sum(if(behavior = 'buy', quantity, 0))::BIGINT AS sales_volume,
       round(sum(pay_amount), 2) AS gmv,
       round(10000 * buy_events / nullif(pv, 0)) / 10000 AS buy_conversion_rate
FROM clean_log
