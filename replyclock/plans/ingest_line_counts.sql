-- Every line of both dumps by kind: row, framing (blank, declaration, root tag), broken, other.
WITH kinds AS (
    SELECT 'posts' AS dump, CASE WHEN regexp_full_match(value, '\x{FEFF}?\s*<row(\s+[A-Za-z_:][-A-Za-z0-9_.:]*\s*=\s*("[^"<]*"|''[^''<]*''))+\s*/>\s*')
                 AND NOT contains(regexp_replace(value, '&(amp|lt|gt|quot|apos|#[0-9]+|#x[0-9A-Fa-f]+);', '', 'g'), '&') THEN 'row'
                WHEN regexp_matches(value, '^\x{FEFF}?\s*<row') THEN 'broken'
                WHEN regexp_full_match(value, '\x{FEFF}?\s*') OR regexp_full_match(value, '\x{FEFF}?\s*<\?xml\s[^>]*\?>\s*')
                     OR regexp_full_match(value, '\x{FEFF}?\s*</?posts\s*>\s*') THEN 'framing'
                ELSE 'other' END AS kind
    FROM posts_xml
    UNION ALL
    SELECT 'users' AS dump, CASE WHEN regexp_full_match(value, '\x{FEFF}?\s*<row(\s+[A-Za-z_:][-A-Za-z0-9_.:]*\s*=\s*("[^"<]*"|''[^''<]*''))+\s*/>\s*')
                 AND NOT contains(regexp_replace(value, '&(amp|lt|gt|quot|apos|#[0-9]+|#x[0-9A-Fa-f]+);', '', 'g'), '&') THEN 'row'
                WHEN regexp_matches(value, '^\x{FEFF}?\s*<row') THEN 'broken'
                WHEN regexp_full_match(value, '\x{FEFF}?\s*') OR regexp_full_match(value, '\x{FEFF}?\s*<\?xml\s[^>]*\?>\s*')
                     OR regexp_full_match(value, '\x{FEFF}?\s*</?users\s*>\s*') THEN 'framing'
                ELSE 'other' END AS kind
    FROM users_xml
)
SELECT dump,
       COUNT(*) AS total_lines,
       COUNT(*) FILTER (WHERE kind = 'row') AS row_lines,
       COUNT(*) FILTER (WHERE kind = 'framing') AS framing_lines,
       COUNT(*) FILTER (WHERE kind = 'broken') AS broken_lines,
       COUNT(*) FILTER (WHERE kind = 'other') AS other_lines
FROM kinds
GROUP BY dump
