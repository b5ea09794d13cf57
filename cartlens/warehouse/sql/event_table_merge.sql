-- uses: clean_deliveries
SELECT event_date,
       count(*) FILTER (first_delivery = 0) AS rows_before,
       count(*) FILTER (first_delivery = 1) AS inserted,
       (sum(delivered) - inserted)::BIGINT AS skipped,
       count(*) AS rows_after
FROM (SELECT event_date, min(delivery) AS first_delivery, sum(delivery) AS delivered
      FROM clean_deliveries
      GROUP BY event_date, event_time, user_id, item_id, category, behavior, province, price, quantity)
GROUP BY event_date
