-- The matches of every referring row, with -1 for a null.
WITH checked (reference, matches) AS (
    SELECT 'company_orders.company_id',
           list(if(r.company_id IS NULL, -1, (SELECT count(*) FROM companies t WHERE t.id = r.company_id)))
    FROM company_orders r
    UNION ALL
    SELECT 'loans.school_id',
           list(if(r.school_id IS NULL, -1, (SELECT count(*) FROM schools t WHERE t.school_id = r.school_id)))
    FROM loans r
    UNION ALL
    SELECT 'journal_entries.invoice_id',
           list(if(r.invoice_id IS NULL, -1, (SELECT count(*) FROM invoices t WHERE t.invoice_id = r.invoice_id)))
    FROM journal_entries r
    UNION ALL
    SELECT 'claims.invoice_id',
           list(if(r.invoice_id IS NULL, -1, (SELECT count(*) FROM invoices t WHERE t.invoice_id = r.invoice_id)))
    FROM claims r
    UNION ALL
    SELECT 'journal_entries.people_id',
           list(if(r.people_id IS NULL, -1, (SELECT count(*) FROM people t WHERE t.people_id = r.people_id)))
    FROM journal_entries r
    UNION ALL
    SELECT 'roster.client_people_id',
           list(if(r.client_people_id IS NULL, -1,
                   (SELECT count(*) FROM people t WHERE t.people_id = r.client_people_id)))
    FROM roster r
    UNION ALL
    SELECT 'event_log.people_id',
           list(if(r.people_id IS NULL, -1, (SELECT count(*) FROM people t WHERE t.people_id = r.people_id)))
    FROM event_log r
    UNION ALL
    SELECT 'event_log.staff_id',
           list(if(r.staff_id IS NULL, -1, (SELECT count(*) FROM people t WHERE t.people_id = r.staff_id)))
    FROM event_log r
    UNION ALL
    SELECT 'event_log.approved_by',
           list(if(r.approved_by IS NULL, -1, (SELECT count(*) FROM people t WHERE t.people_id = r.approved_by)))
    FROM event_log r
)
SELECT reference,
       coalesce(len(list_filter(matches, lambda n: n = -1)), 0) AS null_rows,
       coalesce(len(list_filter(matches, lambda n: n = 0)), 0) AS unmatched_rows,
       coalesce(len(list_filter(matches, lambda n: n = 1)), 0) AS single_rows,
       coalesce(len(list_filter(matches, lambda n: n > 1)), 0) AS multiple_rows
FROM checked
