SELECT ticker, fiscal_year, line_item, val AS value, tag AS source_tag,
    coalesce(period_start, '') AS period_start, coalesce(period_end, '') AS period_end,
    coalesce(filed, '') AS filed_date, coalesce(accn, '') AS accession_number
FROM {{normalize/annual_winners}}
WHERE val IS NOT NULL
