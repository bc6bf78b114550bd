SELECT company_id, count(*) AS n, avg(amount) AS mean_spend,
       quantile_cont(amount, 0.25) AS q25, quantile_cont(amount, 0.5) AS q50, quantile_cont(amount, 0.75) AS q75
FROM (SELECT company_id, CAST(totalspend AS DOUBLE) AS amount FROM company_orders)
WHERE company_id IS NOT NULL AND amount IS NOT NULL
GROUP BY company_id
