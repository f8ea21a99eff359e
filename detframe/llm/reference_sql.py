"""What some of the corpus jobs compute, as SQL in DuckDB's dialect over the same tables."""

EXACT_COPIES = r"""
WITH spaced AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS content FROM documents
)
SELECT
    doc_id,
    min(doc_id) OVER same AS keep_id,
    count(*) OVER same AS group_size,
    doc_id = min(doc_id) OVER same AS kept,
    sha256(content) AS text_sha256
FROM spaced
WINDOW same AS (PARTITION BY content)
"""

SHARED_LINES = r"""
WITH lines AS (
    SELECT doc_id, unnest(string_split(coalesce(text, ''), chr(10))) AS line,
        generate_subscripts(string_split(coalesce(text, ''), chr(10)), 1) AS position
    FROM documents
), keyed AS (
    SELECT *, translate(
        regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS key FROM lines
), shared AS (
    SELECT key, min(doc_id) AS first_id FROM keyed WHERE length(key) >= 10
    GROUP BY key HAVING count(DISTINCT doc_id) >= 2
), marked AS (
    SELECT keyed.*, shared.key IS NOT NULL AND keyed.doc_id != first_id AS dropped
    FROM keyed LEFT JOIN shared USING (key)
)
SELECT
    doc_id,
    count(*) AS n_lines,
    count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (NOT dropped), '')) AS kept_sha256
FROM marked GROUP BY doc_id
"""

LEAKED_BENCHMARK_ITEMS = r"""
WITH texts AS (
    SELECT 'doc' AS kind, doc_id AS id, text FROM documents UNION ALL SELECT 'item', item_id, text FROM benchmark
), split AS (
    SELECT kind, id, list_filter(regexp_split_to_array(lower(coalesce(text, '')), '[^\p{L}\p{N}]+'), lambda w: w != '') AS words
    FROM texts
), shingles AS (
    SELECT DISTINCT kind, id, unnest(list_transform(
        range(1, len(words) - 3), lambda i: array_to_string(words[i:i + 4], ' ')
    )) AS shingle FROM split WHERE len(words) >= 5
), sizes AS (
    SELECT id, count(*) AS n FROM shingles WHERE kind = 'item' GROUP BY id
)
SELECT d.id AS doc_id, i.id AS item_id, count(*) AS shared, any_value(n) AS item_shingles, count(*) / any_value(n) AS containment
FROM shingles d JOIN shingles i ON d.shingle = i.shingle AND d.kind = 'doc' AND i.kind = 'item' JOIN sizes ON sizes.id = i.id
GROUP BY d.id, i.id HAVING count(*) >= 0.8 * any_value(n)
"""
