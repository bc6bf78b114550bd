WITH visits AS (
    SELECT business_type, userid, CAST(date_trunc('month', date_completed_localtime) AS DATE) AS order_month,
           count(*) AS order_rows, sum(coalesce(totalspend, 0)) AS spend
    FROM company_orders JOIN companies ON id = company_id
    WHERE userid IS NOT NULL AND date_completed_localtime IS NOT NULL
    GROUP BY ALL
),
followed AS (
    SELECT *, lag(order_month) OVER (PARTITION BY business_type, userid ORDER BY order_month) AS previous
    FROM visits
)
SELECT business_type, order_month, CAST(sum(order_rows) AS BIGINT) AS order_rows,
       CAST(sum(spend) AS DECIMAL(29, 4)) AS spend,
       count(*) FILTER (previous IS NULL) AS new_users,
       count(*) FILTER (previous = order_month - INTERVAL 1 MONTH) AS retained_users,
       count(*) FILTER (previous < order_month - INTERVAL 1 MONTH) AS returned_users
FROM followed
GROUP BY business_type, order_month
