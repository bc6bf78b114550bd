WITH targets AS (
    SELECT school_id, CAST(sum(original_loan_amount) AS DECIMAL(29, 4)) AS volume, last_sales_cycle
    FROM loans JOIN schools USING (school_id)
    WHERE NOT payment_plan_enabled AND last_sales_cycle < DATE '2020-06-15'
      AND loan_origination_date BETWEEN TIMESTAMP '2020-06-15' AND TIMESTAMP '2021-06-15'
    GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY volume DESC NULLS LAST, school_id, last_sales_cycle) AS target_rank, *
FROM targets
