"""DuckDB equivalents of the parts of the corpus queries that can be expressed in SQL."""

EXACT_DEDUP_SQL = r"""
WITH bare AS (
    SELECT doc_id, length(coalesce(text, '')) AS n_chars,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
SELECT doc_id, first_value(doc_id) OVER preferred AS keep_id, count(*) OVER (PARTITION BY content) AS group_size,
       row_number() OVER preferred = 1 AS kept, sha256(content) AS text_sha256
FROM bare
WINDOW preferred AS (PARTITION BY content ORDER BY n_chars DESC, doc_id NULLS LAST)
"""

URL_RULES_SQL = """
WITH rules (verdict, rule_host, rule_path) AS (
    VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'), ('allow', 'www.example.com', '/en/'),
           ('block', 'net', '/es/'), ('block', 'net', '/fr/')
), parts AS (
    SELECT row_number() OVER () AS line, page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, rule_host || rule_path AS rule, verdict
FROM parts LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY line ORDER BY length(rule) DESC) = 1
"""

WORD_BASELINE_SQL = r"""
WITH RECURSIVE lines AS MATERIALIZED (
    SELECT row_number() OVER () AS line, doc_id, coalesce(doc_id::VARCHAR, '') AS digits,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), crc32 (line, digits, done, state) AS (
    SELECT line, digits, 0, 4294967295 FROM lines
    UNION ALL
    SELECT line, digits, done + 1,
           xor(state >> 1, (xor(state, ascii(digits[done // 8 + 1]) >> (done % 8)) & 1) * 3988292384)
    FROM crc32 WHERE done < 8 * length(digits)
), tokens AS (
    SELECT line, doc_id, xor(state, 4294967295) % 7 = 2 AS held_out,
           unnest(list_append(regexp_extract_all(text, '[^\x20\x09-\x0D]+'), '')) AS token
    FROM lines JOIN crc32 USING (line, digits) WHERE done = 8 * length(digits)
), counts AS (
    SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token
), totals AS (
    SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
       sum(log10((coalesce(c, 0) + 1) / (n + v + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY line, doc_id, held_out, n
"""

SOURCE_DIVERGENCES_SQL = r"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS line, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), uses AS MATERIALIZED (
    SELECT line, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM docs
), kept AS (
    SELECT lang, term FROM uses GROUP BY ALL HAVING count(DISTINCT line) >= 30
), sources AS (
    SELECT DISTINCT lang, source FROM docs
), counts AS (
    SELECT lang, source, term, count(line)::HUGEINT AS n
    FROM sources JOIN kept USING (lang) LEFT JOIN uses USING (lang, source, term)
    GROUP BY ALL
), shares AS MATERIALIZED (
    SELECT *, count(*) OVER own AS v, 1 + 1000000000 * (n + 5) // (sum(n) OVER own + 5 * v) AS p,
           1 + 1000000000 * (sum(n) OVER (PARTITION BY lang, term) + 5)
               // (sum(n) OVER (PARTITION BY lang) + 5 * v) AS q
    FROM counts
    WINDOW own AS (PARTITION BY lang, source)
), items AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(sum(abs(a.p - c.p)), 0) AS value
    FROM (FROM sources LEFT JOIN shares USING (lang, source)) a
    JOIN sources b ON a.lang = b.lang AND a.source != b.source
    LEFT JOIN shares c ON (c.lang, c.source, c.term) = (b.lang, b.source, a.term)
    GROUP BY ALL
    UNION ALL
    SELECT lang, source, 'term', term, p - q FROM shares WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
       (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INT AS rank
FROM items
QUALIFY part = 'pair' OR rank <= 50
"""
