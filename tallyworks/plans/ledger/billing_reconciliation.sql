WITH posted AS (
    SELECT invoice_id, count(*) AS lines, sum(coalesce(credit_amount, 0) - coalesce(debit_amount, 0)) AS revenue
    FROM journal_entries
    WHERE gl_code IN ('5010', '5040', '5050', '5070', '5080', '5100', '5150')
    GROUP BY invoice_id
),
claimed AS (
    SELECT invoice_id, count(*) AS claim_rows, bool_or(c.invoice_number <> i.invoice_number) AS elsewhere
    FROM claims c LEFT JOIN invoices i USING (invoice_id)
    GROUP BY invoice_id
),
ids AS (SELECT invoice_id FROM invoices UNION SELECT invoice_id FROM claimed UNION SELECT invoice_id FROM posted)
SELECT ids.invoice_id, i.invoice_number AS batch, i.vendor_name,
       coalesce(c.claim_rows, 0) AS claim_rows, coalesce(p.lines, 0) AS lines,
       CAST(coalesce(p.revenue, 0) AS DECIMAL(30, 4)) AS revenue,
       CASE WHEN i.invoice_id IS NULL THEN 'No Invoice' WHEN c.claim_rows IS NULL THEN 'Not Claimed'
            WHEN p.lines IS NULL THEN 'Not Posted' WHEN c.elsewhere THEN 'Other Batch' ELSE 'Matched' END AS finding
FROM ids
LEFT JOIN invoices i ON i.invoice_id = ids.invoice_id
LEFT JOIN claimed c ON c.invoice_id IS NOT DISTINCT FROM ids.invoice_id
LEFT JOIN posted p ON p.invoice_id IS NOT DISTINCT FROM ids.invoice_id
