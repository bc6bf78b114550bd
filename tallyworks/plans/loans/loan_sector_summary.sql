SELECT sector, CAST(sum(original_loan_amount) AS DECIMAL(29, 4)) AS volume,
       CAST(sum(original_loan_amount * interest_rate) AS DOUBLE)
           / CAST(nullif(sum(original_loan_amount), 0) AS DOUBLE) AS weighted_rate
FROM loans JOIN schools USING (school_id)
GROUP BY sector
ORDER BY volume DESC NULLS LAST, sector NULLS FIRST
