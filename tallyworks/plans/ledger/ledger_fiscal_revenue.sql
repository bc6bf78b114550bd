WITH lines AS (
    SELECT CAST(year(invoice_from_date) + CAST(month(invoice_from_date) >= 7 AS INTEGER) AS INTEGER) AS fy,
           cost_center_description AS program, right(rtrim(cost_center_code, ' '), 3) AS dep, people_id,
           coalesce(credit_amount, 0) - coalesce(debit_amount, 0) AS amount
    FROM journal_entries
    WHERE invoice_from_date >= DATE '2016-01-01' AND gl_code IN ('5010', '5040', '5050', '5070', '5080', '5100', '5150')
),
levels AS (
    SELECT 'dep' AS detail, * FROM lines
    UNION ALL SELECT 'program', fy, program, NULL, people_id, amount FROM lines
    UNION ALL SELECT 'fy', fy, NULL, NULL, people_id, amount FROM lines
)
SELECT detail, fy, program, dep, CAST(sum(amount) AS DECIMAL(30, 4)) AS revenue, count(DISTINCT people_id) AS persons
FROM levels
GROUP BY ALL
