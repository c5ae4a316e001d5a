WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL
    SELECT false, doc_id, text FROM documents
), split AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM texts
), lengths AS (
    SELECT DISTINCT least(len(words), 13) AS length FROM split WHERE is_item AND len(words) > 0
), runs AS (
    SELECT is_item, id, length, unnest(
        [{'start': i, 'run': array_to_string(words[i:i + length - 1], ' ')} FOR i IN range(1, len(words) - length + 2)],
        recursive := true
    )
    FROM split, lengths
    WHERE NOT is_item OR length = least(len(words), 13)
), hit_words AS (
    SELECT doc.id, item.id::VARCHAR AS item_id, unnest(range(doc.start, doc.start + doc.length)) AS position
    FROM runs doc JOIN runs item USING (run)
    WHERE item.is_item AND NOT doc.is_item
), hits AS (
    SELECT
        id,
        count(DISTINCT position) AS n_hit,
        count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM hit_words
    GROUP BY id
)
SELECT
    id AS doc_id,
    len(words) AS n_words,
    coalesce(n_hit, 0) AS n_hit,
    coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256,
    coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM split LEFT JOIN hits USING (id)
WHERE NOT is_item
