-- Typed users from the users_xml dump lines: complete row lines only,
-- attributes by name, the dump's entities decoded, strict integer text.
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
