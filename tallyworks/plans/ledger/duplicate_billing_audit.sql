WITH RECURSIVE keys AS (
    SELECT people_id AS id, 'insurance ' || nullif(medicaid_number, '') AS key FROM people
    UNION ALL
    SELECT people_id, 'agency ' || nullif(agency_id_no, '') FROM people
),
ties AS (SELECT id, min(id) OVER (PARTITION BY key) AS other FROM keys WHERE key IS NOT NULL),
links AS (SELECT id, other FROM ties UNION SELECT other, id FROM ties),
reached AS (
    SELECT people_id AS id, people_id AS origin
    FROM people WHERE people_id NOT IN (SELECT id FROM links WHERE other < id)
    UNION
    SELECT other, origin FROM reached JOIN links USING (id) WHERE other > origin
),
clients AS (SELECT id AS people_id, min(origin) AS canonical_id FROM reached GROUP BY id),
charges AS (
    SELECT coalesce(canonical_id, people_id) AS client_id, CAST(invoice_from_date AS DATE) AS service_date, invoice_id,
           CAST(sum(coalesce(credit_amount, 0) - coalesce(debit_amount, 0)) AS DECIMAL(30, 4)) AS revenue
    FROM journal_entries LEFT JOIN clients USING (people_id)
    WHERE people_id IS NOT NULL AND invoice_id IS NOT NULL AND invoice_from_date >= DATE '2016-01-01'
      AND gl_code IN ('5010', '5040', '5050', '5070', '5080', '5100', '5150')
    GROUP BY ALL
),
procedures AS (SELECT DISTINCT invoice_id, procedure_code FROM claims WHERE procedure_code IS NOT NULL)
SELECT client_id, service_date, procedure_code, invoice_id,
       count(*) OVER (PARTITION BY client_id, service_date, procedure_code) AS invoice_count, revenue
FROM charges JOIN procedures USING (invoice_id)
WHERE revenue > 0
QUALIFY invoice_count > 1
