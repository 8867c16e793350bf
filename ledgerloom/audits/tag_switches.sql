SELECT ticker, fiscal_year, line_item, value, source_tag,
    lag(fiscal_year) OVER history AS previous_year, lag(source_tag) OVER history AS previous_tag,
    lag(value) OVER history AS previous_value,
    (value - previous_value) / nullif(previous_value, 0) AS relative_change
FROM {{audits/classified_facts}}
WHERE provenance = 'direct'
WINDOW history AS (PARTITION BY ticker, line_item ORDER BY fiscal_year)
QUALIFY source_tag <> previous_tag
