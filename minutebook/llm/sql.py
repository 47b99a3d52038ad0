"""DuckDB reference queries over `documents` for the corpus job outputs that can be expressed in SQL."""

from __future__ import annotations

# The columns of `quality_rules` that do not depend on the fitted log ratios.
TEXT_STATISTICS = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS text, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), lines AS (
    SELECT doc_id,
        list_filter(string_split(text, chr(10)), lambda own: regexp_matches(own, '[^\x20\x09-\x0D]')) AS lines
    FROM texts
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), triples AS (
    SELECT doc_id, place, word || ' ' || lead(word, 1) OVER along || ' ' || lead(word, 2) OVER along AS triple
    FROM placed WINDOW along AS (PARTITION BY doc_id ORDER BY place)
), repeated AS (
    SELECT doc_id, unnest([place, place + 1, place + 2]) AS place
    FROM (FROM triples WHERE triple IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, triple) > 1)
), covered AS (
    SELECT doc_id, count(DISTINCT place) AS places FROM repeated GROUP BY doc_id
)
SELECT doc_id,
    len(words) AS n_words,
    length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(places, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts JOIN lines USING (doc_id) LEFT JOIN covered USING (doc_id)
"""

NEAR_DUPLICATE_GROUPS = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), shingles AS (
    SELECT DISTINCT doc_id,
        concat_ws(' ', word, lead(word, 1) OVER along, lead(word, 2) OVER along, lead(word, 3) OVER along) AS shingle
    FROM placed WINDOW along AS (PARTITION BY doc_id ORDER BY place) QUALIFY place <= greatest(n_words - 3, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT one.doc_id AS one, other.doc_id AS other, count(*) AS n_shared
    FROM shingles one JOIN shingles other ON one.shingle = other.shingle AND one.doc_id <> other.doc_id GROUP BY ALL
), links AS (
    SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * n_shared >= 80 * (a.n_shingles + b.n_shingles - n_shared)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, links.other FROM reached JOIN links ON links.one = reached.other
)
SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n_shingles
"""
