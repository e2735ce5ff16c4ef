WITH numbered AS (
    SELECT row_number() OVER () AS row_no, doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents
),
lines AS (
    SELECT *, translate(trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS line_key
    FROM (SELECT row_no, doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place FROM numbered)
),
common AS (
    SELECT line_key, min(doc_id) AS first_id FROM lines
    WHERE length(line_key) >= 10 GROUP BY line_key HAVING count(DISTINCT [doc_id]) >= 2
),
judged AS (
    SELECT lines.*, common.line_key IS NOT NULL AND doc_id IS DISTINCT FROM first_id AS dropped
    FROM lines LEFT JOIN common ON lines.line_key = common.line_key
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY row_no, doc_id
