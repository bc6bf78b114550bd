WITH posted AS (
    SELECT je_num_short, count(*) AS lines,
           CAST(sum(coalesce(debit_amount, 0) - coalesce(credit_amount, 0)) AS DECIMAL(30, 4)) AS difference
    FROM journal_entries GROUP BY je_num_short
),
meant AS (
    SELECT je_num_short, count(*) AS distinct_lines,
           CAST(sum(coalesce(debit_amount, 0) - coalesce(credit_amount, 0)) AS DECIMAL(30, 4)) AS distinct_difference
    FROM (SELECT DISTINCT * FROM journal_entries) GROUP BY je_num_short
)
SELECT je_num_short, lines, distinct_lines, difference, distinct_difference
FROM posted JOIN meant USING (je_num_short)
WHERE difference <> 0
