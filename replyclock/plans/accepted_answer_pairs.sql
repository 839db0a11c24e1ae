-- Every question row with its accepted answer row; latency only when both dates are valid.
WITH dated AS (
    SELECT *,
           CASE WHEN regexp_full_match(creation_date,
                    '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[.][0-9]{3}')
                THEN epoch_ms(try_strptime(creation_date, '%Y-%m-%dT%H:%M:%S.%g')) END AS ms
    FROM posts
)
SELECT q.post_id AS question_id, a.post_id AS answer_id, a.owner_user_id,
       q.creation_date AS question_date, a.creation_date AS answer_date,
       a.ms - q.ms AS latency_ms
FROM dated q JOIN dated a ON q.accepted_answer_id = a.post_id
WHERE q.post_type_id = 1 AND q.accepted_answer_id IS NOT NULL AND a.post_type_id = 2
