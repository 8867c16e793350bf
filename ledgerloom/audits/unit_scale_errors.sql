WITH series AS (
    SELECT *, lag(value) OVER history AS previous_value, lead(value) OVER history AS next_value
    FROM fact_financials
    WHERE value <> 0
    WINDOW history AS (PARTITION BY ticker, line_item ORDER BY fiscal_year)
)
SELECT *, value / 1000 ** power_of_thousand AS suggested_value
FROM (SELECT *, unnest(range(-7, 8))::INT AS power_of_thousand FROM series)
WHERE power_of_thousand <> 0
    AND suggested_value / previous_value BETWEEN 1 / 3 AND 3
    AND suggested_value / next_value BETWEEN 1 / 3 AND 3
