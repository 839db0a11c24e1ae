-- Id attributes of row lines whose decoded text is not blank and not 64-bit integer text.
SELECT * FROM (
SELECT 'posts' AS dump, 'Id' AS attribute, replace(replace(replace(replace(replace(replace(replace(replace(CASE WHEN regexp_matches(value, '\sId="') THEN regexp_extract(value, '\sId="([^"]*)"', 1) END, '&#xA;', chr(10)), '&#x9;', chr(9)), '&#xD;', chr(13)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&') AS raw_text, value AS line
FROM posts_xml
WHERE regexp_full_match(value, '\x{FEFF}?\s*<row(\s+[A-Za-z_:][-A-Za-z0-9_.:]*\s*=\s*("[^"<]*"|''[^''<]*''))+\s*/>\s*')
           AND NOT contains(regexp_replace(value, '&(amp|lt|gt|quot|apos|#[0-9]+|#x[0-9A-Fa-f]+);', '', 'g'), '&')
UNION ALL
SELECT 'posts' AS dump, 'AcceptedAnswerId' AS attribute, replace(replace(replace(replace(replace(replace(replace(replace(CASE WHEN regexp_matches(value, '\sAcceptedAnswerId="') THEN regexp_extract(value, '\sAcceptedAnswerId="([^"]*)"', 1) END, '&#xA;', chr(10)), '&#x9;', chr(9)), '&#xD;', chr(13)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&') AS raw_text, value AS line
FROM posts_xml
WHERE regexp_full_match(value, '\x{FEFF}?\s*<row(\s+[A-Za-z_:][-A-Za-z0-9_.:]*\s*=\s*("[^"<]*"|''[^''<]*''))+\s*/>\s*')
           AND NOT contains(regexp_replace(value, '&(amp|lt|gt|quot|apos|#[0-9]+|#x[0-9A-Fa-f]+);', '', 'g'), '&')
UNION ALL
SELECT 'posts' AS dump, 'ParentId' AS attribute, replace(replace(replace(replace(replace(replace(replace(replace(CASE WHEN regexp_matches(value, '\sParentId="') THEN regexp_extract(value, '\sParentId="([^"]*)"', 1) END, '&#xA;', chr(10)), '&#x9;', chr(9)), '&#xD;', chr(13)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&') AS raw_text, value AS line
FROM posts_xml
WHERE regexp_full_match(value, '\x{FEFF}?\s*<row(\s+[A-Za-z_:][-A-Za-z0-9_.:]*\s*=\s*("[^"<]*"|''[^''<]*''))+\s*/>\s*')
           AND NOT contains(regexp_replace(value, '&(amp|lt|gt|quot|apos|#[0-9]+|#x[0-9A-Fa-f]+);', '', 'g'), '&')
UNION ALL
SELECT 'posts' AS dump, 'OwnerUserId' AS attribute, replace(replace(replace(replace(replace(replace(replace(replace(CASE WHEN regexp_matches(value, '\sOwnerUserId="') THEN regexp_extract(value, '\sOwnerUserId="([^"]*)"', 1) END, '&#xA;', chr(10)), '&#x9;', chr(9)), '&#xD;', chr(13)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&') AS raw_text, value AS line
FROM posts_xml
WHERE regexp_full_match(value, '\x{FEFF}?\s*<row(\s+[A-Za-z_:][-A-Za-z0-9_.:]*\s*=\s*("[^"<]*"|''[^''<]*''))+\s*/>\s*')
           AND NOT contains(regexp_replace(value, '&(amp|lt|gt|quot|apos|#[0-9]+|#x[0-9A-Fa-f]+);', '', 'g'), '&')
UNION ALL
SELECT 'users' AS dump, 'Id' AS attribute, replace(replace(replace(replace(replace(replace(replace(replace(CASE WHEN regexp_matches(value, '\sId="') THEN regexp_extract(value, '\sId="([^"]*)"', 1) END, '&#xA;', chr(10)), '&#x9;', chr(9)), '&#xD;', chr(13)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&') AS raw_text, value AS line
FROM users_xml
WHERE regexp_full_match(value, '\x{FEFF}?\s*<row(\s+[A-Za-z_:][-A-Za-z0-9_.:]*\s*=\s*("[^"<]*"|''[^''<]*''))+\s*/>\s*')
           AND NOT contains(regexp_replace(value, '&(amp|lt|gt|quot|apos|#[0-9]+|#x[0-9A-Fa-f]+);', '', 'g'), '&')
UNION ALL
SELECT 'users' AS dump, 'AccountId' AS attribute, replace(replace(replace(replace(replace(replace(replace(replace(CASE WHEN regexp_matches(value, '\sAccountId="') THEN regexp_extract(value, '\sAccountId="([^"]*)"', 1) END, '&#xA;', chr(10)), '&#x9;', chr(9)), '&#xD;', chr(13)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&') AS raw_text, value AS line
FROM users_xml
WHERE regexp_full_match(value, '\x{FEFF}?\s*<row(\s+[A-Za-z_:][-A-Za-z0-9_.:]*\s*=\s*("[^"<]*"|''[^''<]*''))+\s*/>\s*')
           AND NOT contains(regexp_replace(value, '&(amp|lt|gt|quot|apos|#[0-9]+|#x[0-9A-Fa-f]+);', '', 'g'), '&')
) AS ids
WHERE raw_text IS NOT NULL AND NOT regexp_full_match(raw_text, '\s*')
  AND (NOT regexp_full_match(raw_text, '[+-]?[0-9]+') OR TRY_CAST(raw_text AS BIGINT) IS NULL)
