WITH graded AS (
    SELECT o.*,
           CASE WHEN orderid IS NULL THEN 'no_order_id'
                WHEN c.id IS NULL THEN 'unknown_company'
                WHEN userid IS NULL THEN 'no_user'
                WHEN date_completed_localtime IS NULL THEN 'no_date'
                WHEN totalspend IS NULL THEN 'no_amount'
                WHEN row_number() OVER (
                    PARTITION BY company_id, orderid, totalspend, date_completed_localtime, userid
                ) > 1 THEN 'repeat'
           END AS reason
    FROM company_orders o LEFT JOIN companies c ON c.id = o.company_id
)
SELECT * FROM graded WHERE reason IS NOT NULL
