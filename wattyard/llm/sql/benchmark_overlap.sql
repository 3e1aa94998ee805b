WITH worded AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL SELECT true, item_id, text FROM benchmark)
), widths AS (
    SELECT id, words, least(10, len(words)) AS width FROM worded WHERE is_item AND len(words) > 0
), windows AS (
    SELECT id AS item_id, unnest(list_transform(range(1, len(words) - width + 2),
        lambda place: array_to_string(words[place:place + width - 1], ' '))) AS passage
    FROM widths
), stretches AS (
    SELECT id, width, unnest(range(1, len(words) - width + 2)) AS start,
        unnest(list_transform(range(1, len(words) - width + 2),
            lambda place: array_to_string(words[place:place + width - 1], ' '))) AS passage
    FROM worded, (SELECT DISTINCT width FROM widths) WHERE NOT is_item
), hits AS (
    SELECT id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item)) AS items
    FROM (SELECT id, item_id::varchar AS item, unnest(range(start, start + width)) AS word
        FROM stretches JOIN windows USING (passage))
    GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    n_hit IS NOT NULL AS contaminated
FROM worded LEFT JOIN hits USING (id) WHERE NOT is_item
