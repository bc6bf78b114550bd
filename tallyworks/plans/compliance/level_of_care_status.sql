WITH enrolments AS (
    SELECT DISTINCT client_people_id, program, program_start, program_end, lower(rtrim(program, ' ')) AS service
    FROM roster
    WHERE program_end >= DATE '2020-06-01'
      AND service IN ('intensive', 'community', 'community-self', 'home-staffed', 'home-visited', 'day', 'prevoc')
),
picks AS (
    SELECT people_id, CAST(actual_date AS DATE) AS made,
           CAST(coalesce(expiration_date, actual_date + INTERVAL 12 MONTH) AS DATE) AS ends
    FROM event_log
    WHERE event_definition_id IN ('care-1', 'care-2')
    QUALIFY rank() OVER (PARTITION BY people_id, event_definition_id ORDER BY actual_date DESC NULLS LAST) = 1
)
SELECT DISTINCT client_people_id, program, program_start, program_end,
       CASE WHEN made IS NULL THEN 'Missing'
            WHEN ends > DATE '2021-06-15' THEN 'Compliant'
            ELSE if(program_end = DATE '2099-01-01', 'Overdue', 'N/A Discharged')
       END AS status,
       coalesce(made, DATE '2099-01-01') AS plan_date, coalesce(ends, DATE '2099-01-01') AS expiry
FROM enrolments LEFT JOIN picks ON people_id = client_people_id
