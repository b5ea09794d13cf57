-- Every row of the log with its time parts, null if the time is invalid, and its paid amount.
SELECT * REPLACE (make_timestamp(epoch_us(received_at)) AS received_at),
       CASE WHEN regexp_full_match(event_time, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
                 AND event_time >= '0001'
            THEN try_strptime(event_time, '%Y-%m-%d %H:%M:%S') END AS event_ts,
       event_ts::DATE AS event_date,
       hour(event_ts)::INT AS event_hour,
       CASE WHEN behavior = 'buy' THEN price * quantity ELSE 0 END AS pay_amount
FROM user_behavior
