-- Hive rules: dates cut to whole epoch seconds, invalid dates dropped,
-- pairs under 5 s dropped, mean per distinct (user_id, display_name).
WITH dated AS (
    SELECT *,
           CASE WHEN regexp_full_match(creation_date,
                    '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[.][0-9]{3}')
                THEN epoch_ms(try_strptime(creation_date, '%Y-%m-%dT%H:%M:%S.%g')) END AS ms
    FROM posts
),
q AS (
    SELECT accepted_answer_id, ms // 1000 AS s
    FROM dated
    WHERE post_type_id = 1 AND accepted_answer_id IS NOT NULL AND ms IS NOT NULL
),
a AS (
    SELECT post_id, owner_user_id, ms // 1000 AS s
    FROM dated
    WHERE post_type_id = 2 AND owner_user_id IS NOT NULL AND ms IS NOT NULL
),
answer_time AS (
    SELECT u.user_id, u.display_name, a.s - q.s AS speed
    FROM q
    JOIN a ON q.accepted_answer_id = a.post_id
    JOIN users u ON a.owner_user_id = u.user_id
    WHERE a.s - q.s >= 5
)
SELECT user_id, display_name, CAST(SUM(speed) AS DOUBLE) / COUNT(*) AS answer_speed
FROM answer_time
GROUP BY user_id, display_name
ORDER BY answer_speed, user_id, display_name NULLS FIRST
