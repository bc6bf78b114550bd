SELECT CAST(year(invoice_from_date) + CAST(month(invoice_from_date) >= 7 AS INTEGER) AS INTEGER) AS fy,
       CAST(year(month_end) + CAST(month(month_end) >= 7 AS INTEGER) AS INTEGER) AS fy_je,
       CAST(date_diff('month', CAST(invoice_from_date AS DATE), month_end) AS INTEGER) AS months_late,
       count(*) AS lines,
       CAST(sum(coalesce(debit_amount, 0) - coalesce(credit_amount, 0)) AS DECIMAL(30, 4)) AS gl_amount
FROM journal_entries
WHERE invoice_from_date >= DATE '2016-01-01' AND gl_code IN ('5010', '5040', '5050', '5070', '5080', '5100', '5150')
GROUP BY ALL
