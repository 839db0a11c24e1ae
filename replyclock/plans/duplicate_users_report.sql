-- User ids in two or more rows; names compared exactly, a null name counting as one value.
SELECT user_id,
       COUNT(*) AS row_count,
       COUNT(DISTINCT display_name) + MAX(CASE WHEN display_name IS NULL THEN 1 ELSE 0 END) AS name_count,
       COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM users v WHERE v.user_id = u.user_id)) AS exact_copies
FROM users u
GROUP BY user_id
HAVING COUNT(*) >= 2
