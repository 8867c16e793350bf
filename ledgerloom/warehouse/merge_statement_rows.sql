WITH incoming AS (
    FROM {{warehouse/known_rows}}
    QUALIFY row_number() OVER (PARTITION BY ticker, fiscal_year, line_item ORDER BY row_id DESC) = 1
)
SELECT ticker, fiscal_year, line_item,
    if(row_id IS NULL, old.value, incoming.value) AS value,
    if(row_id IS NULL, old.source_tag, incoming.source_tag) AS source_tag,
    CASE WHEN old.source_tag IS NULL THEN 'inserted'
        WHEN row_id IS NULL THEN 'unchanged'
        WHEN old.value IS DISTINCT FROM incoming.value OR old.source_tag <> incoming.source_tag
            THEN 'updated'
        ELSE 'unchanged' END AS action
FROM fact_financials old FULL JOIN incoming USING (ticker, fiscal_year, line_item)
