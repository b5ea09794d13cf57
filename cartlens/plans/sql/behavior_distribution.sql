SELECT row_number() OVER (ORDER BY count(*) DESC, label)::INT AS row_no,
       label,
       count(*) AS events,
       100 * count(*) / sum(count(*)) OVER () AS share_pct,
       printf('%.1f%%', share_pct) AS share_text
FROM user_behavior
JOIN (VALUES ('pv', '浏览'), ('fav', '收藏'), ('cart', '加购'), ('buy', '购买')) labels(behavior, label) USING (behavior)
GROUP BY label
