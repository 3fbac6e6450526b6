WITH texts AS (
    SELECT row_number() OVER () AS line, is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark)
), places AS (
    SELECT line, is_item, id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n_words FROM texts
), onward AS (
    SELECT *, list(word) OVER (PARTITION BY line ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS run FROM places
), item_windows AS (
    SELECT id AS item_id, run FROM onward WHERE is_item AND len(run) = least(n_words, 13)
), hits AS (
    SELECT line, item_id, unnest(range(place, place + size)) AS place
    FROM (SELECT line, place, size, run[:size] AS run FROM onward, (SELECT DISTINCT len(run) AS size FROM item_windows)
          WHERE NOT is_item AND len(run) >= size) JOIN item_windows USING (run)
), counted AS (
    SELECT line, count(DISTINCT place) AS n_hit, list_sort(list_distinct(list(item_id::VARCHAR))) AS ids FROM hits GROUP BY line
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(ids), 0) AS n_items,
    sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256, coalesce(20 * n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN counted USING (line)
WHERE NOT is_item
