-- One row per line item and tag; the preferred tag has the lowest priority.
SELECT DISTINCT line_item, statement_type, tag, list_position(tags, tag) AS priority
FROM (SELECT *, unnest(tags) AS tag FROM tag_map)
