"""DuckDB reference implementations of the corpus queries expressible in SQL, used by the tests."""

SOURCE_DIVERGENCE_SQL = r"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS id, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                     'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents),
counts AS (
    SELECT lang, source, term, count(*) AS n, count(DISTINCT id) AS holders
    FROM (SELECT id, lang, source,
                 unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
          FROM docs)
    GROUP BY ALL),
vocabulary AS (
    SELECT lang, term, 1 + 1000000000 * (n + 5) // sum(n + 5) OVER (PARTITION BY lang) AS q
    FROM (SELECT lang, term, sum(n) AS n FROM counts GROUP BY ALL HAVING sum(holders) >= 30)),
sources AS (SELECT DISTINCT lang, source FROM docs),
shares AS (
    SELECT *, 1 + 1000000000 * (n + 5) // sum(n + 5) OVER (PARTITION BY lang, source) AS p
    FROM (SELECT lang, source, term, q, coalesce(n, 0)::HUGEINT AS n
          FROM sources JOIN vocabulary USING (lang) LEFT JOIN counts USING (lang, source, term))),
items AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item,
           coalesce(sum(abs(x.p - y.p)), 0) AS value
    FROM sources a JOIN sources b ON a.lang = b.lang AND a.source <> b.source
    LEFT JOIN shares x ON x.lang = a.lang AND x.source = a.source
    LEFT JOIN shares y ON y.lang = b.lang AND y.source = b.source AND y.term = x.term
    GROUP BY ALL
    UNION ALL
    SELECT lang, source, 'term', term, p - q FROM shares WHERE n > 0 AND p > q)
SELECT lang, source, part, item, value::BIGINT AS value,
       (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INT AS rank
FROM items QUALIFY part = 'pair' OR rank <= 50"""

FILL_IN_MIDDLE_SQL = r"""
WITH docs AS (
    SELECT doc_id, coalesce(text, '') AS body, sha256('42:' || doc_id) AS digest,
           regexp_extract_all(body, '[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+') AS units
    FROM documents),
drawn AS (
    SELECT *, len(units) AS n,
           ('0x' || digest[1:8])::BIGINT % (n + 1) AS one,
           ('0x' || digest[9:16])::BIGINT % (n + 1) AS other,
           CASE WHEN body = '' OR regexp_matches(body, '<[PSM]>')
                     OR ('0x' || digest[17:24])::BIGINT % 100 >= 50 THEN 'plain'
                WHEN ('0x' || digest[25:32])::BIGINT % 100 < 80 THEN 'spm' ELSE 'psm' END AS form
    FROM docs),
parts AS (
    SELECT *, coalesce(array_to_string(units[1:least(one, other)], ''), '') AS head,
           coalesce(array_to_string(units[least(one, other) + 1:greatest(one, other)], ''), '')
               AS middle,
           coalesce(array_to_string(units[greatest(one, other) + 1:n], ''), '') AS tail
    FROM drawn)
SELECT doc_id, n, form,
       CASE WHEN form <> 'plain' THEN length(head) END AS prefix_chars,
       CASE WHEN form <> 'plain' THEN length(middle) END AS middle_chars,
       sha256(CASE form WHEN 'psm' THEN '<P>' || head || '<S>' || tail || '<M>' || middle
                        WHEN 'spm' THEN '<S>' || tail || '<P>' || head || '<M>' || middle
                        ELSE body END) AS output_sha256,
       sha256(body) AS restored_sha256
FROM parts"""
