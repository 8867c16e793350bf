-- What the fallback formulas add to the enclosing statement's `reported` values.
WITH gross AS (
    SELECT a.* REPLACE ('gross_profit' AS line_item, a.value - b.value AS value,
        'COMPUTED: total_revenue - cost_of_revenue' AS source_tag)
    FROM reported a JOIN reported b USING (ticker, fiscal_year)
    WHERE a.line_item = 'total_revenue' AND b.line_item = 'cost_of_revenue'
), with_gross AS (
    FROM reported UNION ALL FROM gross ANTI JOIN reported USING (ticker, fiscal_year, line_item)
), operating AS (
    SELECT a.* REPLACE ('operating_income' AS line_item, a.value - b.value - c.value AS value,
        'COMPUTED: gross_profit - research_and_development_expense - sga_expense' AS source_tag)
    FROM with_gross a
    JOIN reported b USING (ticker, fiscal_year)
    JOIN reported c USING (ticker, fiscal_year)
    WHERE a.line_item = 'gross_profit' AND b.line_item = 'research_and_development_expense'
        AND c.line_item = 'sga_expense'
), liabilities AS (
    SELECT a.* REPLACE ('total_liabilities' AS line_item, a.value + b.value AS value,
        'COMPUTED: current_liabilities + LiabilitiesNoncurrent' AS source_tag)
    FROM reported a JOIN reported b USING (ticker, fiscal_year)
    WHERE a.line_item = 'current_liabilities' AND b.line_item = 'LiabilitiesNoncurrent'
)
FROM (FROM gross UNION ALL FROM operating UNION ALL FROM liabilities)
ANTI JOIN reported USING (ticker, fiscal_year, line_item)
