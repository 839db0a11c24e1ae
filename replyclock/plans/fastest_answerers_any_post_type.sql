-- The RDD-rule ranking over posts and users ingested from the dumps.
WITH posts AS (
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
),
users AS (
    WITH row_lines AS (
        SELECT value FROM users_xml
        WHERE regexp_full_match(value, '\x{FEFF}?\s*<row(\s+[A-Za-z_:][-A-Za-z0-9_.:]*\s*=\s*("[^"<]*"|''[^''<]*''))+\s*/>\s*')
               AND NOT contains(regexp_replace(value, '&(amp|lt|gt|quot|apos|#[0-9]+|#x[0-9A-Fa-f]+);', '', 'g'), '&')
    ),
    texts AS (
        SELECT CASE WHEN regexp_matches(value, '\sId="') THEN regexp_extract(value, '\sId="([^"]*)"', 1) END AS t_user_id,
               CASE WHEN regexp_matches(value, '\sDisplayName="') THEN regexp_extract(value, '\sDisplayName="([^"]*)"', 1) END AS t_display_name,
               CASE WHEN regexp_matches(value, '\sReputation="') THEN regexp_extract(value, '\sReputation="([^"]*)"', 1) END AS t_reputation,
               CASE WHEN regexp_matches(value, '\sCreationDate="') THEN regexp_extract(value, '\sCreationDate="([^"]*)"', 1) END AS t_creation_date,
               CASE WHEN regexp_matches(value, '\sLastAccessDate="') THEN regexp_extract(value, '\sLastAccessDate="([^"]*)"', 1) END AS t_last_access_date,
               CASE WHEN regexp_matches(value, '\sLocation="') THEN regexp_extract(value, '\sLocation="([^"]*)"', 1) END AS t_location,
               CASE WHEN regexp_matches(value, '\sAboutMe="') THEN regexp_extract(value, '\sAboutMe="([^"]*)"', 1) END AS t_about_me,
               CASE WHEN regexp_matches(value, '\sViews="') THEN regexp_extract(value, '\sViews="([^"]*)"', 1) END AS t_views,
               CASE WHEN regexp_matches(value, '\sUpVotes="') THEN regexp_extract(value, '\sUpVotes="([^"]*)"', 1) END AS t_up_votes,
               CASE WHEN regexp_matches(value, '\sDownVotes="') THEN regexp_extract(value, '\sDownVotes="([^"]*)"', 1) END AS t_down_votes,
               CASE WHEN regexp_matches(value, '\sAccountId="') THEN regexp_extract(value, '\sAccountId="([^"]*)"', 1) END AS t_account_id
        FROM row_lines
    )
    SELECT CASE WHEN regexp_full_match(t_user_id, '[+-]?[0-9]+') THEN TRY_CAST(t_user_id AS BIGINT) END AS user_id,
           replace(replace(replace(replace(replace(replace(replace(replace(t_display_name, '&#xA;', chr(10)), '&#x9;', chr(9)), '&#xD;', chr(13)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&') AS display_name,
           CASE WHEN regexp_full_match(t_reputation, '[+-]?[0-9]+') THEN TRY_CAST(t_reputation AS INTEGER) END AS reputation,
           replace(replace(replace(replace(replace(replace(replace(replace(t_creation_date, '&#xA;', chr(10)), '&#x9;', chr(9)), '&#xD;', chr(13)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&') AS creation_date,
           replace(replace(replace(replace(replace(replace(replace(replace(t_last_access_date, '&#xA;', chr(10)), '&#x9;', chr(9)), '&#xD;', chr(13)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&') AS last_access_date,
           replace(replace(replace(replace(replace(replace(replace(replace(t_location, '&#xA;', chr(10)), '&#x9;', chr(9)), '&#xD;', chr(13)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&') AS location,
           replace(replace(replace(replace(replace(replace(replace(replace(t_about_me, '&#xA;', chr(10)), '&#x9;', chr(9)), '&#xD;', chr(13)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&') AS about_me,
           CASE WHEN regexp_full_match(t_views, '[+-]?[0-9]+') THEN TRY_CAST(t_views AS INTEGER) END AS views,
           CASE WHEN regexp_full_match(t_up_votes, '[+-]?[0-9]+') THEN TRY_CAST(t_up_votes AS INTEGER) END AS up_votes,
           CASE WHEN regexp_full_match(t_down_votes, '[+-]?[0-9]+') THEN TRY_CAST(t_down_votes AS INTEGER) END AS down_votes,
           CASE WHEN regexp_full_match(t_account_id, '[+-]?[0-9]+') THEN TRY_CAST(t_account_id AS BIGINT) END AS account_id
    FROM texts
),
dated AS (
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