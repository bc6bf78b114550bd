WITH buyers AS (
    SELECT userid, CAST(sum(coalesce(totalspend, 0)) AS DECIMAL(29, 4)) AS spend,
           max(date_completed_localtime) AS last_order
    FROM company_orders
    WHERE userid IS NOT NULL AND date_completed_localtime IS NOT NULL
    GROUP BY userid
)
SELECT row_number() OVER (ORDER BY spend DESC, userid) AS user_rank, *
FROM buyers
WHERE last_order < TIMESTAMP '2020-10-01'
