WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, is_item, id,
           regexp_extract_all(
               translate(coalesce(text, ''),
                         'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), places AS (
    SELECT row_no, is_item, id, n_words, place,
           list(word) OVER (PARTITION BY row_no ORDER BY place
                            ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
    FROM (SELECT row_no, is_item, id, len(words) AS n_words,
                 generate_subscripts(words, 1) AS place, unnest(words) AS word FROM texts)
), windows AS (
    SELECT id AS item_id, len(ahead) AS width, ahead AS phrase
    FROM places WHERE is_item AND len(ahead) = least(n_words, 10)
), tried AS (
    SELECT row_no, place, ahead[:width] AS phrase
    FROM places JOIN (SELECT DISTINCT width FROM windows) ON width <= len(ahead)
    WHERE NOT is_item
), hits AS (
    SELECT row_no, item_id::VARCHAR AS item, unnest(range(place, place + width)) AS place
    FROM tried JOIN windows USING (phrase)
)
SELECT id AS doc_id, len(any_value(words)) AS n_words, count(DISTINCT place) AS n_hit,
       count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       count(place) > 0 AS contaminated
FROM texts LEFT JOIN hits USING (row_no)
WHERE NOT is_item
GROUP BY row_no, id
