-- Compares every window of the benchmark with the words at every place of every document.
WITH texts AS (
    SELECT is_item, id, coalesce(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ), []) AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark)
),
places AS (
    SELECT is_item, id, n_words, place,
           list(word) OVER (PARTITION BY is_item, id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS ahead
    FROM (SELECT is_item, id, len(words) AS n_words, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts)
),
windows AS (
    SELECT DISTINCT id AS item_id, ahead AS phrase FROM places WHERE is_item AND len(ahead) = least(13, n_words)
),
hits AS (
    SELECT id, item_id, unnest(range(place, place + len(phrase))) AS hit
    FROM places JOIN windows ON ahead[1] = phrase[1]
    WHERE NOT is_item AND ahead[1:len(phrase)] = phrase
),
totals AS (
    SELECT id, count(DISTINCT hit) AS n_hit, count(DISTINCT item_id) AS n_items,
           array_to_string(list_sort(list(DISTINCT item_id::VARCHAR)), ',') AS items
    FROM hits GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, coalesce(20 * n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN totals USING (id)
WHERE NOT is_item
