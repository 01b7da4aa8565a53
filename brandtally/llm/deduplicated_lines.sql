WITH lines AS (
    SELECT *, translate(trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM (SELECT doc_id, unnest(split) AS line, generate_subscripts(split, 1) AS line_no
          FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS split FROM documents))
), shared AS (
    SELECT key, max(doc_id) AS owner FROM lines WHERE length(key) >= 20
    GROUP BY key HAVING count(DISTINCT doc_id) >= 3
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT dropped), ''))
           AS kept_sha256
FROM (SELECT *, coalesce(owner <> doc_id, false) AS dropped FROM lines LEFT JOIN shared USING (key))
GROUP BY doc_id
