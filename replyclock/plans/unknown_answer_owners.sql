-- Owners of accepted pairs that match no users row, with their pair counts.
SELECT a.owner_user_id, COUNT(*) AS pair_count
FROM posts q JOIN posts a ON q.accepted_answer_id = a.post_id
WHERE q.post_type_id = 1 AND q.accepted_answer_id IS NOT NULL AND a.post_type_id = 2
  AND a.owner_user_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM users u WHERE u.user_id = a.owner_user_id)
GROUP BY a.owner_user_id
