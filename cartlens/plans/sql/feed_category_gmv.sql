-- uses: timed_log
SELECT row_number() OVER (ORDER BY gmv, category)::INT AS row_no, *, printf('%.0f', round_even(gmv, 0) + 0) AS gmv_text
FROM (SELECT category, coalesce(round(sum(pay_amount), 2), 0) AS gmv
      FROM timed_log WHERE category IS NOT NULL GROUP BY category)
