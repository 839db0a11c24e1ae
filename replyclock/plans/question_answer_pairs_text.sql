-- Job 1: questions (type text '1', integer accepted id) paired with owned answers from the posts dump.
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
)
SELECT answer_id, question_date, answer_date, owner_id FROM pairs
