WITH formulas (metric, inputs, divisor) AS (
    VALUES ('gross_margin', ['gross_profit'], 'total_revenue'),
        ('operating_margin', ['operating_income'], 'total_revenue'),
        ('net_margin', ['net_income'], 'total_revenue'),
        ('return_on_equity', ['net_income'], 'total_equity'),
        ('return_on_assets', ['net_income'], 'total_assets'),
        ('current_ratio', ['current_assets'], 'current_liabilities'),
        ('working_capital', ['current_assets', 'current_liabilities'], NULL),
        ('debt_to_equity', ['total_debt_long_term'], 'total_equity'),
        ('debt_to_assets', ['total_debt_long_term'], 'total_assets'),
        ('free_cash_flow', ['operating_cash_flow', 'capital_expenditures'], NULL),
        ('fcf_margin', ['operating_cash_flow', 'capital_expenditures'], 'total_revenue'),
        ('cash_flow_quality_ratio', ['operating_cash_flow'], 'net_income')
), needed AS (
    SELECT ticker, fiscal_year, metric, divisor, unnest(list_append(inputs, divisor)) AS line_item
    FROM (SELECT DISTINCT ticker, fiscal_year FROM fact_financials JOIN dim_company USING (ticker)),
        formulas
), found AS (
    SELECT ticker, fiscal_year, metric,
        list(line_item ORDER BY line_item) FILTER (value IS NULL) AS missing,
        list(line_item ORDER BY line_item)
            FILTER (value IS NOT NULL AND starts_with(source_tag, 'COMPUTED:')) AS computed,
        bool_or(line_item = divisor AND value = 0) AS divides_by_zero
    FROM needed LEFT JOIN fact_financials USING (ticker, fiscal_year, line_item)
    WHERE line_item IS NOT NULL
    GROUP BY ticker, fiscal_year, metric
)
SELECT ticker, fiscal_year, metric,
    CASE WHEN len(missing) > 0 THEN 'missing_input' WHEN divides_by_zero THEN 'zero_divisor'
        WHEN len(computed) > 0 THEN 'computed' ELSE 'reported' END AS status,
    coalesce(missing, []) AS missing_inputs, coalesce(computed, []) AS computed_inputs
FROM found
