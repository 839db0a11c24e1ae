-- RDD rules: any post type as question, blank dates dropped, other invalid
-- dates read as 0, milliseconds, user 0 dropped, one row per users row.
WITH dated AS (
    SELECT *,
           creation_date IS NULL OR regexp_full_match(creation_date, '\s*') AS blank,
           coalesce(CASE WHEN regexp_full_match(creation_date,
                        '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[.][0-9]{3}')
                    THEN epoch_ms(try_strptime(creation_date, '%Y-%m-%dT%H:%M:%S.%g')) END, 0) AS ms
    FROM posts
),
q AS (
    SELECT accepted_answer_id, ms FROM dated
    WHERE accepted_answer_id IS NOT NULL AND NOT blank
),
a AS (
    SELECT post_id, owner_user_id, ms FROM dated
    WHERE post_type_id = 2 AND owner_user_id IS NOT NULL AND NOT blank
),
means AS (
    SELECT a.owner_user_id, CAST(SUM(a.ms - q.ms) AS DOUBLE) / COUNT(*) / 1000 AS answer_speed
    FROM q JOIN a ON q.accepted_answer_id = a.post_id
    WHERE a.ms - q.ms >= 5000
    GROUP BY a.owner_user_id
)
SELECT u.user_id, u.display_name, m.answer_speed
FROM users u JOIN means m ON u.user_id = m.owner_user_id
WHERE u.user_id <> 0
ORDER BY m.answer_speed, u.user_id, u.display_name NULLS FIRST
