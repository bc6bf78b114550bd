WITH earned AS (
    SELECT invoice_id, CAST(year(invoice_from_date) + CAST(month(invoice_from_date) >= 7 AS INTEGER) AS INTEGER) AS fy,
           sum(coalesce(credit_amount, 0) - coalesce(debit_amount, 0)) AS amount
    FROM journal_entries
    WHERE invoice_from_date >= DATE '2016-01-01' AND gl_code IN ('5010', '5040', '5050', '5070', '5080', '5100', '5150')
    GROUP BY ALL
)
SELECT vendor_name, fy, count(*) AS invoice_count, CAST(coalesce(sum(i.units), 0) AS DECIMAL(22, 2)) AS units,
       CAST(sum(amount) AS DECIMAL(30, 4)) AS revenue,
       CAST(sum(amount) AS DOUBLE) / CAST(nullif(sum(i.units), 0) AS DOUBLE) AS revenue_per_unit
FROM earned JOIN invoices i USING (invoice_id)
GROUP BY vendor_name, fy
