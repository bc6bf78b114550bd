WITH postings AS (
    SELECT people_id, month_end, je_num_short, line_number,
           CAST(sum(coalesce(debit_amount, 0) - coalesce(credit_amount, 0)) AS DECIMAL(30, 4)) AS gl_amount
    FROM journal_entries
    WHERE gl_code IN ('1527', '1993') AND people_id IS NOT NULL
    GROUP BY ALL
)
SELECT *, sum(gl_amount) OVER (
           PARTITION BY people_id ORDER BY month_end NULLS FIRST, je_num_short NULLS FIRST, line_number NULLS FIRST
       ) AS balance
FROM postings
