WITH texts AS MATERIALIZED (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id::VARCHAR AS item_id, text FROM benchmark)
), windows AS MATERIALIZED (
    SELECT item_id, width, unnest([words[i:i + width - 1] FOR i IN generate_series(1, len(words) - width + 1)]) AS run
    FROM (SELECT *, least(10, len(words)) AS width FROM texts WHERE doc_id IS NULL AND len(words) > 0)
), runs AS (
    SELECT doc_id, width, unnest(starts) AS start, unnest([words[i:i + width - 1] FOR i IN starts]) AS run
    FROM (
        SELECT *, generate_series(1, len(words) - width + 1) AS starts
        FROM texts JOIN (SELECT DISTINCT width FROM windows) ON width <= len(words)
        WHERE doc_id IS NOT NULL
    )
), hits AS (
    SELECT doc_id, item_id, unnest(range(start, start + width)) AS place FROM runs JOIN windows USING (width, run)
)
SELECT doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    count(place) > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM texts WHERE doc_id IS NOT NULL) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
