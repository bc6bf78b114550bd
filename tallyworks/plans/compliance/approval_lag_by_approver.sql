WITH lags AS (
    SELECT approved_by AS approver_id, CAST(approved_date AS DATE) - CAST(actual_date AS DATE) AS days
    FROM event_log
    WHERE approved_by IS NOT NULL AND actual_date IS NOT NULL AND approved_date IS NOT NULL
)
SELECT approver_id, coalesce(last_name || ', ' || coalesce(first_name, ''), 'NO DATA') AS approver,
       count(*) AS approvals, count(*) FILTER (days < 0) AS backdated,
       avg(days) AS mean_days, quantile_cont(CAST(days AS DOUBLE), 0.5) AS median_days
FROM lags LEFT JOIN people ON people_id = approver_id
GROUP BY ALL
