-- Job 3: each user mean keyed by its mean; value is name U+0001 id U+0001 speed as Java prints it.
SELECT answer_speed AS mean,
       coalesce(regexp_replace(display_name, '[\t\x01\r\n]', ' ', 'g'), '') || chr(1) || CAST(user_id AS VARCHAR) || chr(1) || CASE WHEN abs(answer_speed) >= 1e7 THEN substr(replace(CAST(answer_speed AS VARCHAR), '.', ''), 1, 1) || '.' || coalesce(nullif(rtrim(substr(replace(CAST(answer_speed AS VARCHAR), '.', ''), 2), '0'), ''), '0') || 'E' || (length(split_part(CAST(answer_speed AS VARCHAR), '.', 1)) - 1) ELSE CAST(answer_speed AS VARCHAR) END AS value
FROM (
        WITH row_lines AS (
            SELECT value FROM posts_xml
            WHERE regexp_full_match(value, '\x{FEFF}?\s*<row(\s+[A-Za-z_:][-A-Za-z0-9_.:]*\s*=\s*("[^"<]*"|''[^''<]*''))+\s*/>\s*')
                   AND NOT contains(regexp_replace(value, '&(amp|lt|gt|quot|apos|#[0-9]+|#x[0-9A-Fa-f]+);', '', 'g'), '&')
        ),
        texts AS (
            SELECT CASE WHEN regexp_matches(value, '\sId="') THEN regexp_extract(value, '\sId="([^"]*)"', 1) END AS id_t,
                   CASE WHEN regexp_matches(value, '\sPostTypeId="') THEN regexp_extract(value, '\sPostTypeId="([^"]*)"', 1) END AS type_t,
                   CASE WHEN regexp_matches(value, '\sAcceptedAnswerId="') THEN regexp_extract(value, '\sAcceptedAnswerId="([^"]*)"', 1) END AS accepted_t,
                   coalesce(replace(replace(replace(replace(replace(replace(replace(replace(CASE WHEN regexp_matches(value, '\sCreationDate="') THEN regexp_extract(value, '\sCreationDate="([^"]*)"', 1) END, '&#xA;', chr(10)), '&#x9;', chr(9)), '&#xD;', chr(13)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') AS created,
                   CASE WHEN regexp_matches(value, '\sOwnerUserId="') THEN regexp_extract(value, '\sOwnerUserId="([^"]*)"', 1) END AS owner_t
            FROM row_lines
        ),
        questions AS (
            SELECT TRY_CAST(accepted_t AS BIGINT) AS accepted_answer_id, created AS question_date
            FROM texts
            WHERE type_t = '1' AND regexp_full_match(accepted_t, '[+-]?[0-9]+')
        ),
        answers AS (
            SELECT TRY_CAST(id_t AS BIGINT) AS answer_id, created AS answer_date, TRY_CAST(owner_t AS BIGINT) AS owner_id
            FROM texts
            WHERE type_t = '2' AND regexp_full_match(owner_t, '[+-]?[0-9]+') AND TRY_CAST(owner_t AS BIGINT) IS NOT NULL
              AND regexp_full_match(id_t, '[+-]?[0-9]+')
        ),
        pairs AS (
            SELECT a.answer_id, q.question_date, a.answer_date, a.owner_id
            FROM questions q JOIN answers a ON q.accepted_answer_id = a.answer_id
            WHERE q.accepted_answer_id IS NOT NULL AND a.answer_id IS NOT NULL
        ),
        kept AS (
            SELECT owner_id, coalesce(CASE WHEN regexp_full_match(answer_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[.][0-9]{3}') THEN epoch_ms(try_strptime(answer_date, '%Y-%m-%dT%H:%M:%S.%g')) END, 0) - coalesce(CASE WHEN regexp_full_match(question_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[.][0-9]{3}') THEN epoch_ms(try_strptime(question_date, '%Y-%m-%dT%H:%M:%S.%g')) END, 0) AS latency FROM pairs
        ),
        means AS (
            SELECT owner_id, CAST(SUM(latency) AS DOUBLE) / COUNT(*) / 1000 AS answer_speed
            FROM kept WHERE latency >= 5000 GROUP BY owner_id
        ),
        user_rows AS (
            SELECT value FROM users_xml
            WHERE regexp_full_match(value, '\x{FEFF}?\s*<row(\s+[A-Za-z_:][-A-Za-z0-9_.:]*\s*=\s*("[^"<]*"|''[^''<]*''))+\s*/>\s*')
                   AND NOT contains(regexp_replace(value, '&(amp|lt|gt|quot|apos|#[0-9]+|#x[0-9A-Fa-f]+);', '', 'g'), '&')
        ),
        users AS (
            SELECT TRY_CAST(CASE WHEN regexp_matches(value, '\sId="') THEN regexp_extract(value, '\sId="([^"]*)"', 1) END AS BIGINT) AS user_id, replace(replace(replace(replace(replace(replace(replace(replace(CASE WHEN regexp_matches(value, '\sDisplayName="') THEN regexp_extract(value, '\sDisplayName="([^"]*)"', 1) END, '&#xA;', chr(10)), '&#x9;', chr(9)), '&#xD;', chr(13)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&') AS display_name
            FROM user_rows
            WHERE regexp_full_match(CASE WHEN regexp_matches(value, '\sId="') THEN regexp_extract(value, '\sId="([^"]*)"', 1) END, '[+-]?[0-9]+')
        )
        SELECT u.user_id, u.display_name, m.answer_speed
        FROM users u JOIN means m ON u.user_id = m.owner_id
) AS means
