WITH tagged AS (
    SELECT *,
           CAST(date_trunc('month', min(date_completed_localtime) OVER (PARTITION BY userid)) AS DATE) AS cohort_month
    FROM company_orders
    WHERE company_id IN (SELECT id FROM companies) AND userid IS NOT NULL AND date_completed_localtime IS NOT NULL
)
SELECT *, CAST(date_diff('month', cohort_month, date_completed_localtime) AS INTEGER) AS retention_month
FROM tagged
