WITH known AS (
    SELECT userid, coalesce(totalspend, 0) AS amount,
           CAST(date_trunc('month', date_completed_localtime) AS DATE) AS order_month
    FROM company_orders JOIN companies ON id = company_id
    WHERE userid IS NOT NULL AND date_completed_localtime IS NOT NULL
),
buyers AS (SELECT userid, min(order_month) AS cohort_month FROM known GROUP BY userid),
cells AS (
    SELECT cohort_month, CAST(date_diff('month', cohort_month, order_month) AS INTEGER) AS retention_month,
           sum(amount) AS spend, CAST(sum(amount) * 10000 AS HUGEINT) AS ticks, count(DISTINCT userid) AS users
    FROM known JOIN buyers USING (userid)
    GROUP BY ALL
)
SELECT c.cohort_month, c.retention_month, CAST(c.spend AS DECIMAL(29, 4)) AS spend,
       CAST(sign(c.ticks) * sign(base.ticks)
            * ((200 * abs(c.ticks) + abs(base.ticks)) // nullif(2 * abs(base.ticks), 0)) AS BIGINT) AS spend_pct,
       CAST(sum(c.spend) OVER (PARTITION BY c.cohort_month ORDER BY c.retention_month) AS DOUBLE)
           / base.users AS spend_per_user
FROM cells c JOIN cells base ON base.cohort_month = c.cohort_month AND base.retention_month = 0
