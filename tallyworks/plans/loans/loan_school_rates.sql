SELECT school_id, CAST(sum(original_loan_amount) AS DECIMAL(29, 4)) AS volume,
       CAST(sum(original_loan_amount * interest_rate) AS DOUBLE)
           / CAST(nullif(sum(original_loan_amount), 0) AS DOUBLE) AS weighted_rate
FROM loans
WHERE school_id IS NOT NULL
GROUP BY school_id
