-- The dollar datapoints, of any form and year, whose tag and span suit a line item.
SELECT *, fy AS fiscal_year
FROM {{functions/dated_datapoints}}
JOIN {{normalize/tag_priorities}} USING (tag)
WHERE taxonomy = 'us-gaap' AND unit = 'USD'
    AND (statement_type = 'balance_sheet' OR span BETWEEN 330 AND 380)
