WITH charges AS (
    SELECT people_id, invoice_id, CAST(invoice_from_date AS DATE) AS service_date, count(*) AS lines,
           CAST(sum(coalesce(credit_amount, 0) - coalesce(debit_amount, 0)) AS DECIMAL(30, 4)) AS revenue
    FROM journal_entries
    WHERE people_id IS NOT NULL AND invoice_from_date >= DATE '2016-01-01'
      AND gl_code IN ('5010', '5040', '5050', '5070', '5080', '5100', '5150')
    GROUP BY ALL
),
judged AS (
    SELECT *,
           EXISTS (
               SELECT 1 FROM roster
               WHERE client_people_id = c.people_id AND c.service_date BETWEEN program_start AND program_end
           ) AS enrolled,
           (
               SELECT max(CAST(coalesce(expiration_date, actual_date + INTERVAL 12 MONTH) AS DATE))
               FROM event_log e
               WHERE e.people_id = c.people_id AND event_definition_id IN ('care-1', 'care-2')
                 AND CAST(actual_date AS DATE) <= c.service_date
           ) AS last_expiry
    FROM charges c
)
SELECT people_id, invoice_id, service_date,
       CASE WHEN NOT enrolled THEN 'Not Enrolled' WHEN last_expiry IS NULL THEN 'Missing'
            WHEN last_expiry <= service_date THEN 'Overdue' END AS finding,
       last_expiry, lines, revenue
FROM judged
WHERE finding IS NOT NULL
