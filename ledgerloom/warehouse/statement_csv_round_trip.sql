SELECT statement_type, nullif(ticker, '') AS ticker, fiscal_year,
    nullif(line_item, '') AS line_item, value, nullif(source_tag, '') AS source_tag
FROM fact_financials JOIN tag_map USING (line_item)
WHERE statement_type IN ('income_statement', 'balance_sheet', 'cash_flow_statement')
