-- uses: clean_log
WITH audiences AS (
    SELECT *, count(*) OVER (PARTITION BY category) AS users FROM (SELECT DISTINCT category, user_id FROM clean_log)
)
SELECT a.category AS category_a, b.category AS category_b, a.users AS users_a, b.users AS users_b,
       count(*) AS shared_users,
       count(*) / (a.users + b.users - count(*)) AS jaccard
FROM audiences a
JOIN audiences b ON a.user_id = b.user_id AND a.category < b.category
GROUP BY a.category, b.category, a.users, b.users
