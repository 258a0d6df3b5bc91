"""DuckDB SQL reference implementations of the corpus queries that have a unique exact result."""

NEAR_DUPLICATES = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(words) - 4, 1) + 1),
        lambda n: concat_ws(' ', words[n], words[n + 1], words[n + 2], words[n + 3], words[n + 4])
    )) AS shingle
    FROM words WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM words LEFT JOIN shingles USING (doc_id) GROUP BY ALL
), common AS (
    SELECT x.doc_id, y.doc_id AS other, count(*) AS n
    FROM shingles x JOIN shingles y ON x.shingle = y.shingle AND x.doc_id != y.doc_id GROUP BY ALL
), links AS (
    SELECT c.doc_id, c.other
    FROM common c JOIN sizes x ON x.doc_id = c.doc_id JOIN sizes y ON y.doc_id = c.other
    WHERE 100 * c.n >= 75 * (x.n + y.n - c.n)
), reached AS (
    SELECT doc_id, doc_id AS other FROM sizes
    UNION
    SELECT r.doc_id, l.other FROM reached r JOIN links l ON l.doc_id = r.other
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id,
       (SELECT count(*) FROM links WHERE links.doc_id = sizes.doc_id) AS n_links
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n
"""

DUPLICATE_GROUPS = r"""
SELECT doc_id,
       first(doc_id) OVER best AS keep_id,
       count(*) OVER (PARTITION BY stripped) AS group_size,
       doc_id = first(doc_id) OVER best AS kept,
       sha256(stripped) AS text_sha256
FROM (
    SELECT doc_id, length(coalesce(text, '')) AS characters,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS stripped
    FROM documents
)
WINDOW best AS (PARTITION BY stripped ORDER BY characters DESC, doc_id)
"""

WARC_ROUND_TRIP = """
SELECT page_id,
       strlen(payload) AS payload_bytes,
       array_to_string(list_transform(range(32), lambda n: 'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
           1 + ((('0x' || substr(digest, 5 * (n // 4) + 1, 5))::BIGINT >> (15 - 5 * (n % 4))) & 31)
       ]), '') AS payload_digest,
       if(page_id = first_id, 'response', 'revisit') AS record_type,
       nullif(first_id, page_id) AS refers_to
FROM (
    SELECT page_id, coalesce(html, '') AS payload, sha1(payload) AS digest,
           min(page_id) OVER (PARTITION BY payload) AS first_id
    FROM pages
)
"""
