SELECT *,
    (row_number() OVER (
        PARTITION BY line_item, provenance
        ORDER BY sha256(concat_ws('|', 'audit', ticker, fiscal_year, line_item))
    ))::INT AS sample_rank
FROM {{audits/classified_facts}}
QUALIFY sample_rank <= 25
