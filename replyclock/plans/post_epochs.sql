-- Each post with whole epoch seconds (null if invalid) and epoch ms (0 if invalid).
WITH dated AS (
    SELECT post_id, creation_date,
           CASE WHEN regexp_full_match(creation_date,
                    '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[.][0-9]{3}')
                THEN epoch_ms(try_strptime(creation_date, '%Y-%m-%dT%H:%M:%S.%g')) END AS ms
    FROM posts
)
SELECT post_id, creation_date, ms // 1000 AS epoch_seconds, coalesce(ms, 0) AS epoch_millis
FROM dated
