-- uses: clean_log
WITH buyers AS (
    SELECT user_id,
           ((SELECT max(event_date) FROM clean_log) - max(event_date))::INT AS recency_days,
           count(*) AS orders,
           coalesce(round(sum(pay_amount), 2), 0) AS gmv
    FROM clean_log
    WHERE behavior = 'buy'
    GROUP BY user_id
)
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER ())::INT AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY gmv) - 1) // count(*) OVER ())::INT AS m_score
FROM buyers
