WITH month_ends AS (
    SELECT last_day(DATE '2019-06-01' + to_months(CAST(i AS INTEGER))) AS month_end FROM range(24) AS t(i)
),
enrolled AS (
    SELECT DISTINCT client_people_id, month_end
    FROM roster JOIN month_ends ON month_end BETWEEN program_start AND program_end
    WHERE client_people_id IS NOT NULL
),
care AS (SELECT * FROM event_log WHERE event_definition_id IN ('care-1', 'care-2')),
judged AS (
    SELECT month_end, CAST(coalesce(expiration_date, actual_date + INTERVAL 12 MONTH) AS DATE) AS ends
    FROM enrolled LEFT JOIN care ON people_id = client_people_id AND CAST(actual_date AS DATE) <= month_end
    QUALIFY row_number() OVER (
        PARTITION BY client_people_id, month_end ORDER BY actual_date DESC, event_log_id DESC
    ) = 1
)
SELECT month_end, if(ends IS NULL, 'Missing', if(ends > month_end, 'Compliant', 'Overdue')) AS status,
       count(*) AS persons
FROM judged
GROUP BY ALL
