WITH lines AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS bare
    FROM (
        SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS position
        FROM (SELECT doc_id, source, string_split(text, chr(10)) AS parts FROM documents)
    )
), boilerplate AS (
    SELECT l.source, bare
    FROM lines l JOIN (SELECT source, count(*) AS pages FROM documents GROUP BY source) s
        ON l.source IS NOT DISTINCT FROM s.source
    WHERE bare <> ''
    GROUP BY l.source, bare, pages
    HAVING count(DISTINCT doc_id) >= 3 AND count(DISTINCT doc_id) * 100 > pages
), cleaned AS (
    SELECT doc_id, count(b.bare) AS removed,
        coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (b.bare IS NULL), '') AS rest
    FROM lines l LEFT JOIN boilerplate b ON l.source IS NOT DISTINCT FROM b.source AND l.bare = b.bare
    GROUP BY doc_id
)
SELECT doc_id, source, rest AS text, coalesce(removed, 0) AS n_lines_removed
FROM documents LEFT JOIN cleaned USING (doc_id)
