-- Post ids in two or more rows, with distinct whole rows and distinct accepted answers.
SELECT post_id,
       COUNT(*) AS row_count,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM posts v WHERE v.post_id = p.post_id)) AS version_count,
       COUNT(DISTINCT accepted_answer_id) AS accepted_count
FROM posts p
GROUP BY post_id
HAVING COUNT(*) >= 2
