-- Per document, the words inside ten-word windows of benchmark items. Ids are taken to be unique.
WITH texts AS (
    SELECT 'document' AS side, doc_id AS id, text FROM documents
    UNION ALL
    SELECT 'item', item_id, text FROM benchmark
),
worded AS (
    SELECT side, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
),
sizes AS (
    SELECT DISTINCT least(len(words), 10) AS size FROM worded WHERE side = 'item' AND len(words) > 0
),
windows AS (
    SELECT side, id, size, start, array_to_string(words[start:start + size - 1], ' ') AS passage
    FROM (
        SELECT *, unnest(range(1, len(words) - size + 2)) AS start
        FROM worded JOIN sizes ON side = 'document' OR size = least(len(words), 10)
    )
),
hits AS (
    SELECT doc.id, item.id::VARCHAR AS item_id, unnest(range(doc.start, doc.start + doc.size)) AS place
    FROM windows AS doc JOIN windows AS item USING (passage)
    WHERE doc.side = 'document' AND item.side = 'item'
)
SELECT id AS doc_id,
       n_words,
       count(DISTINCT place) AS n_hit,
       count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
       count(place) > 0 AS contaminated
FROM (SELECT id, len(words) AS n_words FROM worded WHERE side = 'document') LEFT JOIN hits USING (id)
GROUP BY id, n_words
