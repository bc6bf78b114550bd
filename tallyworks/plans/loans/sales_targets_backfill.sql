WITH runs AS (
    SELECT CAST(DATE '2020-07-15' + to_months(CAST(i AS INTEGER)) AS DATE) AS run_date FROM range(12) AS t(i)
),
targets AS (
    SELECT run_date, school_id, CAST(sum(original_loan_amount) AS DECIMAL(29, 4)) AS volume, last_sales_cycle
    FROM loans
    JOIN schools USING (school_id)
    JOIN runs ON loan_origination_date BETWEEN run_date - INTERVAL 1 YEAR AND CAST(run_date AS TIMESTAMP)
    WHERE NOT payment_plan_enabled AND last_sales_cycle < run_date - INTERVAL 1 YEAR
    GROUP BY ALL
)
SELECT run_date,
       row_number() OVER (PARTITION BY run_date ORDER BY volume DESC NULLS LAST, school_id, last_sales_cycle)
           AS target_rank,
       school_id, volume, last_sales_cycle
FROM targets
