-- uses: clean_log
WITH items AS (
    SELECT item_id, round(sum(pay_amount), 2) AS gmv, round(100 * gmv)::HUGEINT AS cents
    FROM clean_log
    GROUP BY item_id
    HAVING gmv > 0 AND isfinite(gmv)
), ranked AS (
    SELECT *, row_number() OVER best_first AS item_rank, sum(cents) OVER best_first AS so_far, sum(cents) OVER () AS total
    FROM items
    WINDOW best_first AS (ORDER BY gmv DESC, item_id)
)
SELECT item_id, item_rank, gmv,
       so_far / total AS cumulative_share,
       CASE WHEN 100 * (so_far - cents) < 80 * total THEN 'A'
            WHEN 100 * (so_far - cents) < 95 * total THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
