-- Posts rows per creation-date status; always three rows.
WITH status AS (
    SELECT CASE WHEN creation_date IS NULL OR regexp_full_match(creation_date, '\s*') THEN 'missing'
                WHEN regexp_full_match(creation_date,
                        '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[.][0-9]{3}')
                     AND try_strptime(creation_date, '%Y-%m-%dT%H:%M:%S.%g') IS NOT NULL THEN 'valid'
                ELSE 'malformed' END AS status
    FROM posts
)
SELECT s.status, COUNT(st.status) AS row_count
FROM (VALUES ('valid'), ('missing'), ('malformed')) AS s(status)
LEFT JOIN status st ON st.status = s.status
GROUP BY s.status
