-- Lines of either dump that start like a row but are not a complete row line.
SELECT 'posts' AS dump, value AS line FROM posts_xml
WHERE regexp_matches(value, '^\x{FEFF}?\s*<row') AND NOT (regexp_full_match(value, '\x{FEFF}?\s*<row(\s+[A-Za-z_:][-A-Za-z0-9_.:]*\s*=\s*("[^"<]*"|''[^''<]*''))+\s*/>\s*')
           AND NOT contains(regexp_replace(value, '&(amp|lt|gt|quot|apos|#[0-9]+|#x[0-9A-Fa-f]+);', '', 'g'), '&'))
UNION ALL
SELECT 'users' AS dump, value AS line FROM users_xml
WHERE regexp_matches(value, '^\x{FEFF}?\s*<row') AND NOT (regexp_full_match(value, '\x{FEFF}?\s*<row(\s+[A-Za-z_:][-A-Za-z0-9_.:]*\s*=\s*("[^"<]*"|''[^''<]*''))+\s*/>\s*')
           AND NOT contains(regexp_replace(value, '&(amp|lt|gt|quot|apos|#[0-9]+|#x[0-9A-Fa-f]+);', '', 'g'), '&'))
