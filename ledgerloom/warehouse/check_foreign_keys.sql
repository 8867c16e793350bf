SELECT 'ticker' AS column_name, ticker AS unknown_value, count(*) AS row_count,
    min(row_id) AS first_row_id
FROM statement_rows ANTI JOIN roster USING (ticker) WHERE ticker <> '' GROUP BY ticker
UNION ALL
SELECT 'line_item', line_item, count(*), min(row_id)
FROM statement_rows ANTI JOIN tag_map USING (line_item) WHERE line_item <> '' GROUP BY line_item
