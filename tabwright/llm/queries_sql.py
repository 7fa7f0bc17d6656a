"""DuckDB equivalents of the corpus queries that can be expressed in SQL."""

_LOWER_TEXT = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_SPACED_WORDS = rf"regexp_extract_all({_LOWER_TEXT}, '[^\x20\x09-\x0D]+')"
_ALPHANUMERIC_WORDS = (
    rf"regexp_extract_all({_LOWER_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

NEAR_DUPLICATE_GROUPS_SQL = f"""
WITH RECURSIVE words AS (
    SELECT doc_id, {_SPACED_WORDS} AS w FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
        unnest(list_transform(range(1, greatest(len(w) - 3, 2)), lambda i: array_to_string(w[i:i + 4], ' '))) AS shingle
    FROM words WHERE len(w) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) WHERE a.doc_id != b.doc_id GROUP BY ALL
), links AS (
    SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared.n >= 80 * (a.n + b.n - shared.n)
), reached(doc_id, target) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, other FROM reached JOIN links ON target = one
)
SELECT doc_id, n AS n_shingles, min(target) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""

BENCHMARK_CONTAMINATION_SQL = f"""
WITH items AS (
    SELECT item_id, {_ALPHANUMERIC_WORDS} AS w FROM benchmark
), passages AS (
    SELECT item_id, least(len(w), 10) AS width,
        unnest(list_transform(range(1, greatest(len(w) - 8, 2)), lambda i: array_to_string(w[i:i + 9], ' '))) AS passage
    FROM items WHERE len(w) > 0
), words AS (
    SELECT doc_id, {_ALPHANUMERIC_WORDS} AS w FROM documents
), places AS (
    SELECT doc_id, width, unnest(range(1, len(w) - width + 2)) AS place,
        unnest(list_transform(range(1, len(w) - width + 2), lambda i: array_to_string(w[i:i + width - 1], ' ')))
            AS passage
    FROM words, (SELECT DISTINCT width FROM passages)
), hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + width)) AS word
    FROM places JOIN passages USING (width, passage)
), counted AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
        coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '') AS item_list
    FROM documents LEFT JOIN hits USING (doc_id) GROUP BY doc_id
)
SELECT doc_id, len(w) AS n_words, n_hit, n_items, sha256(item_list) AS items_sha256, n_hit > 0 AS contaminated
FROM words JOIN counted USING (doc_id)
"""
