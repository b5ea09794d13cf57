-- uses: timed_log
WITH best AS (
    SELECT item_id, category,
           coalesce(round(sum(pay_amount), 2), 0) AS gmv,
           row_number() OVER (ORDER BY gmv DESC, coalesce(sum(quantity), 0) DESC, item_id, category) AS place
    FROM timed_log
    WHERE behavior = 'buy' AND item_id IS NOT NULL AND category IS NOT NULL
    GROUP BY item_id, category
    QUALIFY place <= 10
)
SELECT row_number() OVER (ORDER BY place DESC)::INT AS row_no,
       item_id || '（' || category || '）' AS item_label,
       gmv,
       printf('%.0f', round_even(gmv, 0) + 0) AS gmv_text
FROM best
