WITH vendors AS (
    SELECT DISTINCT invoice_number, vendor_name, units FROM invoices WHERE payor_vendor_id IS NOT NULL
),
fanned AS (SELECT invoice_id, count(*) AS copies FROM claims LEFT JOIN vendors USING (invoice_number) GROUP BY ALL),
claimed AS (SELECT invoice_id, count(*) AS claim_rows FROM claims GROUP BY ALL),
earned AS (
    SELECT invoice_id, count(*) AS lines,
           CAST(sum(coalesce(credit_amount, 0) - coalesce(debit_amount, 0)) AS DECIMAL(30, 4)) AS revenue
    FROM journal_entries
    WHERE invoice_from_date >= DATE '2016-01-01' AND gl_code IN ('5010', '5040', '5050', '5070', '5080', '5100', '5150')
    GROUP BY ALL
)
SELECT invoice_id, claim_rows, copies, lines, revenue, CAST(revenue * (copies - 1) AS DECIMAL(38, 4)) AS excess
FROM earned JOIN claimed USING (invoice_id) JOIN fanned USING (invoice_id)
WHERE copies > 1
