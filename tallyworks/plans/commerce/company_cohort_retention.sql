WITH visits AS (
    SELECT DISTINCT company_id, userid, CAST(date_trunc('month', date_completed_localtime) AS DATE) AS order_month
    FROM company_orders JOIN companies ON id = company_id
    WHERE userid IS NOT NULL AND date_completed_localtime IS NOT NULL
),
buyers AS (SELECT company_id, userid, min(order_month) AS cohort_month FROM visits GROUP BY ALL),
sizes AS (SELECT company_id, cohort_month, count(*) AS size FROM buyers GROUP BY ALL)
SELECT company_id, cohort_month,
       CAST(date_diff('month', cohort_month, order_month) AS INTEGER) AS retention_month,
       count(*) AS users,
       CAST((200 * count(*) + size) // (2 * size) AS INTEGER) AS retention_pct
FROM visits JOIN buyers USING (company_id, userid) JOIN sizes USING (company_id, cohort_month)
GROUP BY company_id, cohort_month, order_month, size
