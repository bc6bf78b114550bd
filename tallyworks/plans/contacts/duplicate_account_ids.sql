SELECT account_id, count(*) AS occurrences
FROM contacts
WHERE account_id IS NOT NULL
GROUP BY ALL
HAVING occurrences > 1
