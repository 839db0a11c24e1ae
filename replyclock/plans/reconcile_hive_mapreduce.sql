-- Hive against MapReduce rules per user id, matching within 1 second.
WITH dated AS (
    SELECT *,
           CASE WHEN regexp_full_match(creation_date,
                    '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[.][0-9]{3}')
                THEN epoch_ms(try_strptime(creation_date, '%Y-%m-%dT%H:%M:%S.%g')) END AS ms
    FROM posts
),
hive_means AS (
    SELECT a.owner_user_id, CAST(SUM(a.ms // 1000 - q.ms // 1000) AS DOUBLE) / COUNT(*) AS speed
    FROM dated q JOIN dated a ON q.accepted_answer_id = a.post_id
    WHERE q.post_type_id = 1 AND a.post_type_id = 2 AND a.owner_user_id IS NOT NULL
      AND q.ms IS NOT NULL AND a.ms IS NOT NULL AND a.ms // 1000 - q.ms // 1000 >= 5
    GROUP BY a.owner_user_id
),
mr_means AS (
    SELECT a.owner_user_id,
           CAST(SUM(coalesce(a.ms, 0) - coalesce(q.ms, 0)) AS DOUBLE) / COUNT(*) / 1000 AS speed
    FROM dated q JOIN dated a ON q.accepted_answer_id = a.post_id
    WHERE q.post_type_id = 1 AND a.post_type_id = 2 AND a.owner_user_id IS NOT NULL
      AND coalesce(a.ms, 0) - coalesce(q.ms, 0) >= 5000
    GROUP BY a.owner_user_id
),
lft AS (SELECT DISTINCT u.user_id, m.speed FROM users u JOIN hive_means m ON u.user_id = m.owner_user_id),
rgt AS (SELECT DISTINCT u.user_id, m.speed FROM users u JOIN mr_means m ON u.user_id = m.owner_user_id)
SELECT coalesce(l.user_id, r.user_id) AS user_id, l.speed AS left_speed, r.speed AS right_speed,
       CASE WHEN r.user_id IS NULL THEN 'left_only'
            WHEN l.user_id IS NULL THEN 'right_only'
            WHEN abs(l.speed - r.speed) <= 1.0 THEN 'match'
            ELSE 'differ' END AS status
FROM lft l FULL OUTER JOIN rgt r ON l.user_id = r.user_id
