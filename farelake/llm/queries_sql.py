"""DuckDB reference SQL that reproduces the results of ``queries`` without an index, on views named after the tables."""

BENCHMARK_OVERLAP = r"""
WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), windows AS (
    SELECT id AS item_id, least(len(words), 13) AS size,
           unnest([array_to_string(words[i:i + 12], ' ') FOR i IN range(1, greatest(len(words) - 12, 1) + 1)]) AS phrase
    FROM texts WHERE is_item AND len(words) > 0
), runs AS (
    SELECT id, size, first, string_agg(word, ' ') OVER (
        PARTITION BY id, size ORDER BY first ROWS BETWEEN CURRENT ROW AND size - 1 FOLLOWING) AS phrase
    FROM (SELECT id, unnest(words) AS word, generate_subscripts(words, 1) AS first FROM texts WHERE NOT is_item),
         (SELECT DISTINCT size FROM windows)
), hits AS (
    SELECT id, count(DISTINCT position) AS n_hit, list_sort(list(DISTINCT item_id::VARCHAR)) AS items
    FROM (SELECT id, item_id, unnest(range(first, first + size)) AS position
          FROM runs JOIN windows USING (phrase, size))
    GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       coalesce(20 * n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN hits USING (id) WHERE NOT is_item
"""
