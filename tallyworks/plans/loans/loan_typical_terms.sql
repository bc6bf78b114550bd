WITH centres AS (
    SELECT 'original_loan_amount' AS column_name, avg(CAST(original_loan_amount AS DOUBLE)) AS mean,
           median(CAST(original_loan_amount AS DOUBLE)) AS median
    FROM loans
    UNION ALL
    SELECT 'interest_rate', avg(CAST(interest_rate AS DOUBLE)), median(CAST(interest_rate AS DOUBLE)) FROM loans
),
texts AS (SELECT CAST(COLUMNS('amount|rate') AS VARCHAR) FROM loans),
modes AS (
    SELECT column_name, mode, count(*) AS loans_at_mode
    FROM (UNPIVOT texts ON COLUMNS(*) INTO NAME column_name VALUE mode)
    GROUP BY column_name, mode
    QUALIFY rank() OVER (PARTITION BY column_name ORDER BY count(*) DESC) = 1
)
SELECT * FROM centres LEFT JOIN modes USING (column_name)
