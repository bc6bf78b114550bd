SELECT column_name, value, count(*) AS estimate
FROM (UNPIVOT (SELECT company_id, orderid, userid FROM company_orders) ON COLUMNS(*) INTO NAME column_name VALUE value)
GROUP BY column_name, value
QUALIFY 200 * count(*) >= sum(count(*)) OVER (PARTITION BY column_name)
