-- The well-formed statement rows, typed.
SELECT row_id, ticker, try_cast(fiscal_year AS INT) AS fiscal_year, line_item,
    try_cast(value AS DECIMAL(20, 4)) AS value, source_tag
FROM statement_rows line
WHERE length(ticker) BETWEEN 1 AND 10 AND length(line_item) BETWEEN 1 AND 50
    AND length(source_tag) BETWEEN 1 AND 150
    AND regexp_full_match(line.fiscal_year, '\d{4}') AND line.fiscal_year BETWEEN '2000' AND '2100'
    AND regexp_full_match(coalesce(line.value, ''), '(-?\d{1,15}(\.\d+)?)?')
