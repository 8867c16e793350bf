SELECT ticker, fiscal_year, line_item, val AS value, tag AS source_tag, point_id
FROM {{normalize/annual_winners}}
