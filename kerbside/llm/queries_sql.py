"""DuckDB reference queries for two corpus jobs, using brute-force comparison of all n-grams and shingles."""

from string import ascii_lowercase, ascii_uppercase


def _words(pattern: str) -> str:
    return f"regexp_extract_all(translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}'), '{pattern}')"


_ALPHANUMERIC_WORDS = _words(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_SPACED_WORDS = _words(r"[^\x20\x09-\x0D]+")
_STARTS = "range(1, len(words) - width + 2)"
_PASSAGES = (
    f"unnest([array_to_string(words[p : p + width - 1], ' ') FOR p IN {_STARTS}])"
)

BENCHMARK_OVERLAP = f"""
    WITH texts AS (SELECT doc_id, {_ALPHANUMERIC_WORDS} AS words FROM documents),
    items AS (SELECT item_id::VARCHAR AS item, {_ALPHANUMERIC_WORDS} AS words, least(len(words), 10) AS width
              FROM benchmark),
    hits AS (
        FROM (SELECT doc_id, width, unnest({_STARTS}) AS place, {_PASSAGES} AS passage
              FROM (SELECT *, unnest((SELECT list(DISTINCT width) FROM items WHERE width > 0)) AS width FROM texts))
        JOIN (SELECT item, {_PASSAGES} AS passage FROM items WHERE width > 0) USING (passage)
    ),
    found AS (
        SELECT doc_id, count(DISTINCT word_no) AS n_hit, count(DISTINCT item) AS n_items,
               string_agg(DISTINCT item, ',' ORDER BY item) AS named
        FROM (SELECT doc_id, item, unnest(range(place, place + width)) AS word_no FROM hits) GROUP BY doc_id
    )
    SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
           sha256(coalesce(named, '')) AS items_sha256, found.n_hit IS NOT NULL AS contaminated
    FROM texts LEFT JOIN found USING (doc_id)
"""

NEAR_DUPLICATE_GROUPS = f"""
    WITH RECURSIVE texts AS (SELECT doc_id, {_SPACED_WORDS} AS words, least(len(words), 5) AS width FROM documents),
    shingles AS (
        SELECT *, count(*) OVER (PARTITION BY doc_id) AS size
        FROM (SELECT DISTINCT doc_id, {_PASSAGES} AS shingle FROM texts WHERE width > 0)
    ),
    links AS (
        SELECT a.doc_id, b.doc_id AS other_id FROM shingles a JOIN shingles b USING (shingle)
        GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
    ),
    reached AS (
        SELECT doc_id, doc_id AS origin FROM documents
        UNION SELECT other_id, origin FROM reached JOIN links USING (doc_id)
    )
    SELECT doc_id, coalesce(size, 0) AS n_shingles, min(origin) AS component_id
    FROM reached LEFT JOIN (SELECT DISTINCT doc_id, size FROM shingles) USING (doc_id) GROUP BY ALL
"""
