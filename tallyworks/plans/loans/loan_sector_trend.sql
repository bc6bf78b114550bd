WITH quarters AS (
    SELECT sector, CAST(date_trunc('quarter', loan_origination_date) AS DATE) AS quarter_start,
           sum(original_loan_amount) AS volume, sum(original_loan_amount * interest_rate) AS interest,
           CAST(sum(original_loan_amount) * 10000 AS HUGEINT) AS ticks
    FROM loans JOIN schools USING (school_id)
    WHERE loan_origination_date IS NOT NULL AND original_loan_amount IS NOT NULL
    GROUP BY ALL
),
based AS (SELECT *, arg_min(ticks, quarter_start) OVER (PARTITION BY sector) AS base FROM quarters)
SELECT sector, quarter_start, CAST(volume AS DECIMAL(29, 4)) AS volume,
       CAST(interest AS DOUBLE) / CAST(nullif(volume, 0) AS DOUBLE) AS weighted_rate,
       CAST(sign(ticks) * sign(base) * ((200 * abs(ticks) + abs(base)) // nullif(2 * abs(base), 0)) AS BIGINT)
           AS pct_of_first
FROM based
