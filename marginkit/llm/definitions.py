"""Brute-force reference implementations of the corpus queries in DuckDB SQL, used by the tests."""

_WORDS_CTE = r"""
texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
"""

_CLASSES_CTE = """
reach(id, other) AS (
    SELECT id, id FROM items
    UNION
    SELECT links.a, reach.other FROM links JOIN reach ON links.b = reach.id
    WHERE reach.other < links.a
),
classes AS (
    SELECT id, min(other) AS class_id, (SELECT count(*) FROM links WHERE a = id) AS n_links
    FROM reach GROUP BY id
)
"""

SUBSTRING_DEDUP_SQL = f"""
WITH {_WORDS_CTE},
windows AS (
    SELECT *, if(count(*) OVER fifty = 50, md5(string_agg(word, ' ') OVER fifty), NULL) AS content
    FROM words
    WINDOW fifty AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
),
judged AS (
    SELECT *, content IS NOT NULL AND min(doc_id) OVER (PARTITION BY content) < doc_id AS repeats
    FROM windows
),
covered AS (
    SELECT *,
           bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS removed
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), ''))
           AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""

JACCARD_JOIN_SQL = f"""
WITH RECURSIVE {_WORDS_CTE},
items AS (SELECT doc_id AS id FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER five AS shingle
    FROM words
    WINDOW five AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY count(*) OVER five = 5 OR place = 1
),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS MATERIALIZED (
    SELECT x.doc_id AS a, y.doc_id AS b
    FROM sized x JOIN sized y ON x.shingle = y.shingle AND x.doc_id <> y.doc_id
    GROUP BY x.doc_id, y.doc_id, x.size, y.size
    HAVING 5 * count(*) >= 4 * (x.size + y.size - count(*))
),
{_CLASSES_CTE}
SELECT id AS doc_id, class_id, n_links, id = class_id AS kept FROM classes
"""

EMBEDDING_DEDUP_SQL = f"""
WITH RECURSIVE items AS (SELECT vec_id AS id, embedding::DOUBLE[] AS vector FROM embeddings),
usable AS MATERIALIZED (
    SELECT * FROM items
    WHERE len([x FOR x IN vector IF isfinite(x)]) = len(vector)
      AND len([x FOR x IN vector IF x <> 0]) > 0
),
links AS MATERIALIZED (
    SELECT x.id AS a, y.id AS b
    FROM usable x JOIN usable y ON len(x.vector) = len(y.vector) AND x.id <> y.id
    WHERE list_cosine_similarity(x.vector, y.vector) >= 0.95
),
{_CLASSES_CTE}
SELECT id AS vec_id, n_links, class_id AS component_id, id = class_id AS kept FROM classes
"""

WARC_ROUND_TRIP_SQL = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
marked AS (
    SELECT *, unhex(sha1(payload))::BIT::VARCHAR AS bits,
           nullif(max(page_id) OVER (PARTITION BY payload), page_id) AS refers_to
    FROM payloads
)
SELECT page_id, strlen(payload) AS payload_bytes,
       array_to_string(
           ['ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || bits[i:i + 4])::INT + 1]
            FOR i IN range(1, 160, 5)], ''
       ) AS payload_digest,
       CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type,
       refers_to
FROM marked
"""
