SELECT orderid, count(*) AS occurrences,
       count(DISTINCT (company_id, totalspend, date_completed_localtime, userid)) AS versions,
       min(totalspend) AS min_spend, max(totalspend) AS max_spend,
       min(date_completed_localtime) AS first_time, max(date_completed_localtime) AS last_time
FROM company_orders
WHERE orderid IS NOT NULL
GROUP BY orderid
HAVING count(*) > 1
