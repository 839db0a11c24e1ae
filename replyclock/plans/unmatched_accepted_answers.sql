-- Question rows whose accepted id matches no answer row, with the reason.
SELECT q.post_id AS question_id, q.accepted_answer_id,
       CASE WHEN NOT EXISTS (SELECT 1 FROM posts p WHERE p.post_id = q.accepted_answer_id)
            THEN 'missing' ELSE 'not_an_answer' END AS reason
FROM posts q
WHERE q.post_type_id = 1 AND q.accepted_answer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM posts a WHERE a.post_id = q.accepted_answer_id AND a.post_type_id = 2)
