-- uses: timed_log
SELECT row_number() OVER (ORDER BY gmv DESC, province)::INT AS row_no, *,
       printf('%.0f', round_even(gmv, 0) + 0) AS gmv_text
FROM (SELECT province, coalesce(round(sum(pay_amount), 2), 0) AS gmv
      FROM timed_log WHERE province IS NOT NULL GROUP BY province)
QUALIFY row_no <= 10
