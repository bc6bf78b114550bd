WITH quarters AS (SELECT 2016 + i // 4 AS y, i % 4 + 1 AS q FROM range(24) AS t(i))
SELECT 'Q' || q || ' ' || y AS label, CAST(coalesce(sum(original_loan_amount), 0) AS DECIMAL(29, 4)) AS volume
FROM quarters LEFT JOIN loans ON year(loan_origination_date) = y AND quarter(loan_origination_date) = q
GROUP BY y, q
