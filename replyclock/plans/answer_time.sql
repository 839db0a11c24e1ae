-- The Hive rows before averaging: one per (question, answer, users row) kept.
WITH dated AS (
    SELECT *,
           CASE WHEN regexp_full_match(creation_date,
                    '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[.][0-9]{3}')
                THEN epoch_ms(try_strptime(creation_date, '%Y-%m-%dT%H:%M:%S.%g')) // 1000 END AS s
    FROM posts
)
SELECT u.user_id, u.display_name, a.s - q.s AS speed
FROM dated q
JOIN dated a ON q.accepted_answer_id = a.post_id
JOIN users u ON a.owner_user_id = u.user_id
WHERE q.post_type_id = 1 AND a.post_type_id = 2
  AND q.s IS NOT NULL AND a.s IS NOT NULL AND a.s - q.s >= 5
