WITH enrolments AS (
    SELECT DISTINCT client_people_id, program, program_start, program_end, lower(rtrim(program, ' ')) AS service
    FROM roster
    WHERE program_end >= DATE '2020-06-01'
      AND service IN ('intensive', 'community', 'community-self', 'home-staffed', 'home-visited', 'day', 'prevoc')
),
picks AS (
    SELECT people_id, CAST(actual_date AS DATE) AS made,
           CAST(coalesce(expiration_date, actual_date + INTERVAL 12 MONTH) AS DATE) AS ends,
           event_definition_id = 'form-1'
               OR coalesce(approved_by IN (SELECT people_id FROM people WHERE last_name IS NOT NULL), false) AS signed
    FROM event_log
    WHERE (event_definition_id IN ('money-1', 'money-2', 'money-3')
           OR event_definition_id = 'form-1' AND len(list_filter(other_descriptions, lambda d: d ILIKE 'money%')) > 0)
      AND (program_name IS NULL OR lower(rtrim(program_name, ' '))
           IN ('intensive', 'community', 'community-self', 'home-staffed', 'home-visited', 'day', 'prevoc'))
    QUALIFY row_number() OVER (PARTITION BY people_id ORDER BY actual_date DESC NULLS LAST, event_log_id DESC) = 1
),
paired AS (
    SELECT *, service IN ('community', 'community-self', 'day') AS exempt
    FROM enrolments LEFT JOIN picks ON people_id = client_people_id
)
SELECT client_people_id, program, program_start, program_end,
       CASE WHEN exempt THEN 'N/A'
            WHEN made IS NULL THEN 'Missing'
            WHEN ends > DATE '2021-06-15' AND NOT signed THEN 'Incomplete'
            WHEN ends >= DATE '2021-12-01' THEN 'Compliant'
            WHEN ends >= DATE '2021-06-01' THEN 'Compliant < 6 Months'
            WHEN program_end <> DATE '2099-01-01' THEN 'N/A Discharged'
            ELSE if(ends >= DATE '2021-04-17', 'Overdue < 60 Days', 'Overdue')
       END AS status,
       coalesce(if(exempt, NULL, made), DATE '2099-01-01') AS plan_date,
       coalesce(if(exempt, NULL, ends), DATE '2099-01-01') AS expiry
FROM paired
