WITH lines AS (
    SELECT * FROM journal_entries LEFT JOIN people USING (people_id) WHERE invoice_from_date >= DATE '2016-01-01'
),
donors AS (
    SELECT DISTINCT ON (invoice_number, agency_id_no) invoice_number, agency_id_no,
           replace(cost_center_code, '-', '') AS cost_center, cost_center_description AS program
    FROM lines
    WHERE gl_code IN ('5010', '5040', '5050', '5070', '5080', '5100', '5150')
    ORDER BY gl_code, account_description NULLS FIRST, cost_center NULLS FIRST, program NULLS FIRST
)
SELECT CAST(year(invoice_from_date) + CAST(month(invoice_from_date) >= 7 AS INTEGER) AS INTEGER) AS fy,
       cost_center, program, count(*) AS lines,
       CAST(sum(coalesce(debit_amount, 0) - coalesce(credit_amount, 0)) AS DECIMAL(30, 4)) AS gl_amount
FROM lines LEFT JOIN donors USING (invoice_number, agency_id_no)
WHERE gl_code IN ('1527', '1993')
GROUP BY ALL
