WITH periods AS {{periods/first_reported_periods}},
based AS (
    SELECT this.*, base.start_date AS base_start, base.val AS base_val
    FROM periods this JOIN periods base USING (ticker, tag)
    WHERE this.span BETWEEN 80 AND 290 AND base.span BETWEEN 330 AND 380
        AND base.end_date = this.start_date - 1
    QUALIFY row_number() OVER (
        PARTITION BY ticker, tag, this.start_date, this.end_date ORDER BY base.start_date DESC
    ) = 1
)
SELECT ticker, tag, based.start_date, based.end_date,
    base_val + based.val - earlier.val AS ttm_value
FROM based JOIN periods earlier USING (ticker, tag)
WHERE earlier.start_date = base_start AND based.end_date - earlier.end_date BETWEEN 358 AND 372
QUALIFY row_number() OVER (
    PARTITION BY ticker, tag, based.start_date, based.end_date ORDER BY earlier.end_date DESC
) = 1
