-- Typed posts from the posts_xml dump lines: complete row lines only,
-- attributes by name, the dump's entities decoded, strict integer text.
WITH row_lines AS (
    SELECT value FROM posts_xml
    WHERE regexp_full_match(value, '\x{FEFF}?\s*<row(\s+[A-Za-z_:][-A-Za-z0-9_.:]*\s*=\s*("[^"<]*"|''[^''<]*''))+\s*/>\s*')
           AND NOT contains(regexp_replace(value, '&(amp|lt|gt|quot|apos|#[0-9]+|#x[0-9A-Fa-f]+);', '', 'g'), '&')
),
texts AS (
    SELECT CASE WHEN regexp_matches(value, '\sId="') THEN regexp_extract(value, '\sId="([^"]*)"', 1) END AS t_post_id,
           CASE WHEN regexp_matches(value, '\sPostTypeId="') THEN regexp_extract(value, '\sPostTypeId="([^"]*)"', 1) END AS t_post_type_id,
           CASE WHEN regexp_matches(value, '\sAcceptedAnswerId="') THEN regexp_extract(value, '\sAcceptedAnswerId="([^"]*)"', 1) END AS t_accepted_answer_id,
           CASE WHEN regexp_matches(value, '\sParentId="') THEN regexp_extract(value, '\sParentId="([^"]*)"', 1) END AS t_parent_id,
           CASE WHEN regexp_matches(value, '\sCreationDate="') THEN regexp_extract(value, '\sCreationDate="([^"]*)"', 1) END AS t_creation_date,
           CASE WHEN regexp_matches(value, '\sOwnerUserId="') THEN regexp_extract(value, '\sOwnerUserId="([^"]*)"', 1) END AS t_owner_user_id,
           CASE WHEN regexp_matches(value, '\sScore="') THEN regexp_extract(value, '\sScore="([^"]*)"', 1) END AS t_score,
           CASE WHEN regexp_matches(value, '\sViewCount="') THEN regexp_extract(value, '\sViewCount="([^"]*)"', 1) END AS t_view_count,
           CASE WHEN regexp_matches(value, '\sAnswerCount="') THEN regexp_extract(value, '\sAnswerCount="([^"]*)"', 1) END AS t_answer_count,
           CASE WHEN regexp_matches(value, '\sCommentCount="') THEN regexp_extract(value, '\sCommentCount="([^"]*)"', 1) END AS t_comment_count,
           CASE WHEN regexp_matches(value, '\sTitle="') THEN regexp_extract(value, '\sTitle="([^"]*)"', 1) END AS t_title,
           CASE WHEN regexp_matches(value, '\sTags="') THEN regexp_extract(value, '\sTags="([^"]*)"', 1) END AS t_tags,
           CASE WHEN regexp_matches(value, '\sBody="') THEN regexp_extract(value, '\sBody="([^"]*)"', 1) END AS t_body,
           CASE WHEN regexp_matches(value, '\sLastActivityDate="') THEN regexp_extract(value, '\sLastActivityDate="([^"]*)"', 1) END AS t_last_activity_date
    FROM row_lines
)
SELECT CASE WHEN regexp_full_match(t_post_id, '[+-]?[0-9]+') THEN TRY_CAST(t_post_id AS BIGINT) END AS post_id,
       CASE WHEN regexp_full_match(t_post_type_id, '[+-]?[0-9]+') THEN TRY_CAST(t_post_type_id AS INTEGER) END AS post_type_id,
       CASE WHEN regexp_full_match(t_accepted_answer_id, '[+-]?[0-9]+') THEN TRY_CAST(t_accepted_answer_id AS BIGINT) END AS accepted_answer_id,
       CASE WHEN regexp_full_match(t_parent_id, '[+-]?[0-9]+') THEN TRY_CAST(t_parent_id AS BIGINT) END AS parent_id,
       replace(replace(replace(replace(replace(replace(replace(replace(t_creation_date, '&#xA;', chr(10)), '&#x9;', chr(9)), '&#xD;', chr(13)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&') AS creation_date,
       CASE WHEN regexp_full_match(t_owner_user_id, '[+-]?[0-9]+') THEN TRY_CAST(t_owner_user_id AS BIGINT) END AS owner_user_id,
       CASE WHEN regexp_full_match(t_score, '[+-]?[0-9]+') THEN TRY_CAST(t_score AS INTEGER) END AS score,
       CASE WHEN regexp_full_match(t_view_count, '[+-]?[0-9]+') THEN TRY_CAST(t_view_count AS INTEGER) END AS view_count,
       CASE WHEN regexp_full_match(t_answer_count, '[+-]?[0-9]+') THEN TRY_CAST(t_answer_count AS INTEGER) END AS answer_count,
       CASE WHEN regexp_full_match(t_comment_count, '[+-]?[0-9]+') THEN TRY_CAST(t_comment_count AS INTEGER) END AS comment_count,
       replace(replace(replace(replace(replace(replace(replace(replace(t_title, '&#xA;', chr(10)), '&#x9;', chr(9)), '&#xD;', chr(13)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&') AS title,
       replace(replace(replace(replace(replace(replace(replace(replace(t_tags, '&#xA;', chr(10)), '&#x9;', chr(9)), '&#xD;', chr(13)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&') AS tags,
       replace(replace(replace(replace(replace(replace(replace(replace(t_body, '&#xA;', chr(10)), '&#x9;', chr(9)), '&#xD;', chr(13)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&') AS body,
       replace(replace(replace(replace(replace(replace(replace(replace(t_last_activity_date, '&#xA;', chr(10)), '&#x9;', chr(9)), '&#xD;', chr(13)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&') AS last_activity_date
FROM texts
