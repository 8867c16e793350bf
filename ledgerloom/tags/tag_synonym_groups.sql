WITH RECURSIVE links AS (
    SELECT unnest([tag_a, tag_b]) AS tag, unnest([tag_b, tag_a]) AS other
    FROM {{tags/tag_synonym_candidates}}
), reach AS (
    SELECT tag, tag AS reached FROM links
    UNION
    SELECT reach.tag, other FROM reach JOIN links ON links.tag = reached
)
SELECT reach.tag, min(reached) AS group_tag, count(DISTINCT reached) AS group_size,
    list_sort(list_distinct(list(line_item))) AS line_items
FROM reach LEFT JOIN {{normalize/tag_priorities}} listed ON listed.tag = reached
GROUP BY reach.tag
