"""DuckDB reference queries. They use naive joins and are only suitable for small tables."""

_LOWER_TEXT = """translate(coalesce(text, ''),
    'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"""

JACCARD_COMPONENTS = rf"""
WITH RECURSIVE
words AS (
    SELECT doc_id, regexp_extract_all({_LOWER_TEXT}, '[^\x20\x09-\x0D]+') AS w FROM documents),
sets AS MATERIALIZED (
    SELECT doc_id, list_distinct(
        [array_to_string(w[i:i + 4], ' ')
         FOR i IN range(1, greatest(len(w) - 3, least(len(w) + 1, 2)))]
    ) AS shingles
    FROM words),
members AS MATERIALIZED (SELECT doc_id, len(shingles) AS n, unnest(shingles) AS shingle FROM sets),
links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other
    FROM members a JOIN members b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.n, b.n
    HAVING 100 * count(*) >= 80 * (a.n + b.n - count(*))),
reach AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT reach.doc_id, links.other FROM reach JOIN links ON links.doc_id = reach.other)
SELECT doc_id, len(any_value(shingles)) AS n_shingles, min(other) AS component_id
FROM sets JOIN reach USING (doc_id)
GROUP BY doc_id
"""

_ALPHANUMERIC_WORDS = (
    rf"regexp_extract_all({_LOWER_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

BENCHMARK_OVERLAP = f"""
WITH
texts AS MATERIALIZED (SELECT doc_id, {_ALPHANUMERIC_WORDS} AS w FROM documents),
items AS (
    SELECT item_id::VARCHAR AS item_id, {_ALPHANUMERIC_WORDS} AS w, least(len(w), 10) AS n
    FROM benchmark),
windows AS MATERIALIZED (
    SELECT item_id, n,
        unnest([array_to_string(w[i:i + n - 1], ' ') FOR i IN range(1, len(w) - n + 2)]) AS passage
    FROM items WHERE n > 0),
passages AS (
    SELECT doc_id, n, unnest(range(1, len(w) - n + 2)) AS start,
        unnest([array_to_string(w[i:i + n - 1], ' ') FOR i IN range(1, len(w) - n + 2)]) AS passage
    FROM texts, (SELECT DISTINCT n FROM windows)),
hits AS (
    SELECT doc_id, item_id, unnest(range(start, start + n)) AS place
    FROM passages JOIN windows USING (n, passage)),
found AS (
    SELECT doc_id, count(DISTINCT place) AS places, list_sort(list_distinct(list(item_id))) AS ids
    FROM hits GROUP BY doc_id)
SELECT doc_id, len(w) AS n_words, coalesce(places, 0) AS n_hit, coalesce(len(ids), 0) AS n_items,
    sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM texts LEFT JOIN found USING (doc_id)
"""
