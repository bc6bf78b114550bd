WITH owed AS (
    SELECT invoice_id, CAST(min(invoice_from_date) AS DATE) AS service_date,
           sum(coalesce(debit_amount, 0) - coalesce(credit_amount, 0)) AS balance
    FROM journal_entries
    WHERE gl_code IN ('1527', '1993') AND month_end <= DATE '2021-05-31'
    GROUP BY invoice_id
)
SELECT invoice_id, vendor_name, service_date, CAST(DATE '2021-05-31' - service_date AS INTEGER) AS age_days,
       CASE WHEN age_days IS NULL THEN 'undated' WHEN age_days <= 30 THEN '0-30' WHEN age_days <= 60 THEN '31-60'
            WHEN age_days <= 90 THEN '61-90' ELSE 'over 90' END AS age_band,
       CAST(balance AS DECIMAL(30, 4)) AS balance
FROM owed LEFT JOIN invoices USING (invoice_id)
WHERE owed.balance <> 0
