"""DuckDB reference queries for the corpus reports that have exact results."""

BENCHMARK_CONTAMINATION = r"""
WITH texts AS (
    SELECT 'document' AS kind, doc_id AS id, text FROM documents
    UNION ALL SELECT 'item', item_id, text FROM benchmark
), worded AS (
    SELECT kind, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), item_windows AS (
    SELECT DISTINCT id AS item_id, width, array_to_string(words[first:first + width - 1], ' ') AS passage
    FROM (SELECT *, least(len(words), 10) AS width, unnest(range(1, len(words) - width + 2)) AS first
          FROM worded WHERE kind = 'item' AND len(words) > 0)
), doc_windows AS (
    SELECT id AS doc_id, width, unnest(range(1, len(words) - width + 2)) AS first,
        unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS passage
    FROM worded, (SELECT DISTINCT width FROM item_windows) WHERE kind = 'document'
), hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item_id::VARCHAR)) AS items
    FROM (SELECT doc_id, item_id, unnest(range(first, first + width)) AS place
          FROM doc_windows JOIN item_windows USING (width, passage))
    GROUP BY doc_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, hits.doc_id IS NOT NULL AS contaminated
FROM worded LEFT JOIN hits ON id = hits.doc_id
WHERE kind = 'document'
"""

REPEATED_LINES = r"""
WITH lines AS (
    SELECT doc_id, unnest(split) AS line, generate_subscripts(split, 1) AS place
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS split FROM documents)
), keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
), repeated AS (
    SELECT key, max(doc_id) AS keeper FROM keyed WHERE length(key) >= 20 GROUP BY key HAVING count(DISTINCT doc_id) >= 3
), judged AS (
    SELECT *, coalesce(doc_id != keeper, false) AS dropped FROM keyed LEFT JOIN repeated USING (key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""
