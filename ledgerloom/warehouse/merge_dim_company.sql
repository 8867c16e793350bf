WITH versions AS (
    SELECT *, 1 AS age FROM dim_company
    UNION ALL
    SELECT *, 0 FROM (FROM {{warehouse/admitted_companies}} EXCEPT FROM dim_company)
)
SELECT ticker, (row_number() OVER (PARTITION BY ticker ORDER BY age DESC))::INT AS version,
    company_name, subsector, age = min(age) OVER (PARTITION BY ticker) AS is_current
FROM versions
