-- Each (user_id, display_name) with its speed under the Hive, MapReduce and RDD rules.
WITH dated AS (
    SELECT *,
           creation_date IS NULL OR regexp_full_match(creation_date, '\s*') AS blank,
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
rdd_means AS (
    SELECT a.owner_user_id,
           CAST(SUM(coalesce(a.ms, 0) - coalesce(q.ms, 0)) AS DOUBLE) / COUNT(*) / 1000 AS speed
    FROM dated q JOIN dated a ON q.accepted_answer_id = a.post_id
    WHERE NOT q.blank AND a.post_type_id = 2 AND a.owner_user_id IS NOT NULL AND NOT a.blank
      AND coalesce(a.ms, 0) - coalesce(q.ms, 0) >= 5000
    GROUP BY a.owner_user_id
),
tagged AS (
    SELECT u.user_id, u.display_name, m.speed AS hive_speed, NULL::DOUBLE AS mapreduce_speed,
           NULL::DOUBLE AS rdd_speed
    FROM users u JOIN hive_means m ON u.user_id = m.owner_user_id
    UNION ALL
    SELECT u.user_id, u.display_name, NULL, m.speed, NULL
    FROM users u JOIN mr_means m ON u.user_id = m.owner_user_id
    UNION ALL
    SELECT u.user_id, u.display_name, NULL, NULL, m.speed
    FROM users u JOIN rdd_means m ON u.user_id = m.owner_user_id
    WHERE u.user_id <> 0
)
SELECT user_id, display_name, MAX(hive_speed) AS hive_speed, MAX(mapreduce_speed) AS mapreduce_speed,
       MAX(rdd_speed) AS rdd_speed
FROM tagged
GROUP BY user_id, display_name
