"""What the queries return, stated a second time in DuckDB SQL where SQL can. The tests compare the two."""

NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), numbered AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER w, lead(word, 2) OVER w, lead(word, 3) OVER w) AS s
    FROM numbered WINDOW w AS (PARTITION BY doc_id ORDER BY place) QUALIFY place <= greatest(n_words - 3, 1)
), sizes AS MATERIALIZED (
    SELECT doc_id, count(s) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b ON a.s = b.s AND a.doc_id != b.doc_id GROUP BY ALL
), links AS MATERIALIZED (
    SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared.n >= 80 * (a.n + b.n - shared.n)
), reached(doc_id, source) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT other, source FROM reached JOIN links ON one = doc_id WHERE source < other
)
SELECT doc_id, n AS n_shingles, min(source) AS component_id, min(source) = doc_id AS kept
FROM reached JOIN sizes USING (doc_id) GROUP BY doc_id, n
"""

REPEATED_SPAN_REMOVAL_SQL = r"""
WITH worded AS (
    SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM documents
), numbered AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded
), windows AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING) AS passage
    FROM numbered
), judged AS (
    SELECT *, place + 19 <= n_words AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1 AS again
    FROM windows
), covered AS (
    SELECT *, bool_or(again) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS removed FROM judged
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""

WEB_ARCHIVE_RECORDS_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest
    FROM pages
), earliest AS (
    SELECT *, min(page_id) OVER (PARTITION BY payload_digest) AS first_id FROM payloads
)
SELECT page_id, payload_bytes, payload_digest,
    CASE WHEN payload_bytes >= 100 AND page_id > first_id THEN 'revisit' ELSE 'response' END AS record_type,
    CASE WHEN record_type = 'revisit' THEN first_id END AS refers_to
FROM earliest
"""
