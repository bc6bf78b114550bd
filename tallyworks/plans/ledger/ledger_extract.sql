WITH lines AS (
    SELECT j.* EXCLUDE (people_id), p.*, i.units,
           c.procedure_code, c.plan_name, c.invoice_number AS claimed_in,
           j.gl_code IN ('5010', '5040', '5050', '5070', '5080', '5100', '5150') AS is_revenue,
           struct_pack(
               rev_gl := j.gl_code, account := j.account_description,
               cost_center := replace(j.cost_center_code, '-', ''),
               dep := right(rtrim(j.cost_center_code, ' '), 3), program := j.cost_center_description
           ) AS own
    FROM journal_entries j
    LEFT JOIN people p ON p.people_id = j.people_id
    LEFT JOIN invoices i ON i.invoice_id = j.invoice_id
    LEFT JOIN claims c ON c.invoice_id = j.invoice_id
    WHERE j.invoice_from_date >= DATE '2016-01-01'
),
donors AS (
    SELECT invoice_number, agency_id_no,
           list(own ORDER BY own.rev_gl, own.account NULLS FIRST, own.cost_center NULLS FIRST,
                             own.dep NULLS FIRST, own.program NULLS FIRST)[1:2] AS ranked
    FROM lines WHERE is_revenue
    GROUP BY ALL
),
vendors AS (
    SELECT DISTINCT invoice_number AS claimed_in, vendor_name, units AS vendor_units
    FROM invoices WHERE payor_vendor_id IS NOT NULL
),
completed AS (
    SELECT *, CASE WHEN is_revenue THEN own ELSE ranked[1] END AS main,
           CASE WHEN NOT is_revenue THEN ranked[2] END AS extra
    FROM lines LEFT JOIN donors USING (invoice_number, agency_id_no) LEFT JOIN vendors USING (claimed_in)
    WHERE is_revenue OR gl_code IN ('1527', '1993')
)
SELECT DISTINCT
    people_id, medicaid_number, invoice_number AS batch, gl_code,
    main['rev_gl'] AS rev_gl, main['account'] AS account_description,
    extra['rev_gl'] AS rev_gl2, extra['account'] AS account_description2,
    je_num_short, line_number, main['cost_center'] AS cost_center, agency_id_no AS agency_id,
    trim(concat(last_name, ', ', first_name, ' ', middle_name), ' ') AS child,
    main['dep'] AS dep, main['program'] AS program, month_order AS gl_month, entry_year AS gl_year,
    CAST(month(invoice_from_date) AS INTEGER) AS serv_month, CAST(year(invoice_from_date) AS INTEGER) AS serv_year,
    CAST(coalesce(debit_amount, 0) - coalesce(credit_amount, 0) AS DECIMAL(20, 4)) AS gl_amount,
    CAST(invoice_from_date AS DATE) AS service_date, procedure_code AS proc_code, units,
    CAST(year(invoice_from_date) + CAST(month(invoice_from_date) >= 7 AS INTEGER) AS INTEGER) AS fy,
    CAST(year(month_end) + CAST(month(month_end) >= 7 AS INTEGER) AS INTEGER) AS fy_je,
    plan_name, vendor_name, vendor_units
FROM completed
