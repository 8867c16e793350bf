WITH winners AS (FROM {{normalize/annual_winners}} WHERE end_date IS NOT NULL)
SELECT this.ticker, this.fiscal_year, this.line_item, this.tag AS source_tag, this.end_date,
    max(this.end_date) OVER (PARTITION BY this.ticker, this.fy) AS latest_end,
    this.end_date < latest_end AS is_behind, earlier.fy IS NOT NULL AS repeats_prior_year
FROM winners this
LEFT JOIN winners earlier ON earlier.ticker = this.ticker AND earlier.line_item = this.line_item
    AND earlier.fy = this.fy - 1 AND earlier.end_date = this.end_date
QUALIFY is_behind OR repeats_prior_year
