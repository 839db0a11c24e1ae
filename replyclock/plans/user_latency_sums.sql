-- RDD-rule pairs totalled per answer owner, owners without users rows included.
WITH dated AS (
    SELECT *,
           creation_date IS NULL OR regexp_full_match(creation_date, '\s*') AS blank,
           coalesce(CASE WHEN regexp_full_match(creation_date,
                        '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[.][0-9]{3}')
                    THEN epoch_ms(try_strptime(creation_date, '%Y-%m-%dT%H:%M:%S.%g')) END, 0) AS ms
    FROM posts
),
kept AS (
    SELECT a.owner_user_id, a.ms - q.ms AS latency
    FROM dated q JOIN dated a ON q.accepted_answer_id = a.post_id
    WHERE q.accepted_answer_id IS NOT NULL AND NOT q.blank
      AND a.post_type_id = 2 AND a.owner_user_id IS NOT NULL AND NOT a.blank
      AND a.ms - q.ms >= 5000
)
SELECT owner_user_id, COUNT(*) AS answer_count, CAST(SUM(latency) AS BIGINT) AS total_latency_ms,
       CAST(SUM(latency) AS DOUBLE) / COUNT(*) / 1000 AS answer_speed
FROM kept
GROUP BY owner_user_id
