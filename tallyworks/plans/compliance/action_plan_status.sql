WITH enrolments AS (
    SELECT DISTINCT client_people_id, program, program_start, program_end, lower(rtrim(program, ' ')) AS service
    FROM roster
    WHERE program_end >= DATE '2020-06-01'
      AND service IN ('intensive', 'community', 'community-self', 'home-staffed', 'home-visited', 'day', 'prevoc')
),
plans AS (
    SELECT people_id, split_part(event_definition_id, '-', 1) AS kind, lower(rtrim(program_name, ' ')) AS service,
           CAST(actual_date AS DATE) AS made,
           CAST(coalesce(expiration_date, actual_date + INTERVAL 12 MONTH) AS DATE) AS ends,
           coalesce(approved_by IN (SELECT people_id FROM people WHERE last_name IS NOT NULL), false) AS signed
    FROM event_log
    WHERE regexp_full_match(event_definition_id, '(prevoc|intensive|home|community|day)-[12]')
    QUALIFY row_number() OVER (PARTITION BY people_id, kind ORDER BY actual_date DESC NULLS LAST, event_log_id DESC) = 1
),
required AS (
    SELECT *, client_people_id AS people_id, unnest(['prevoc', 'intensive', 'home', 'community', 'day']) AS kind
    FROM enrolments
)
SELECT client_people_id, program, program_start, program_end, kind,
       CASE WHEN kind <> split_part(service, '-', 1) THEN 'N/A'
            WHEN program_end <> DATE '2099-01-01' THEN 'N/A Discharged'
            WHEN made IS NULL THEN 'Missing'
            WHEN ends > DATE '2021-06-15' AND NOT signed THEN 'Incomplete'
            WHEN ends >= DATE '2021-12-01' THEN 'Compliant'
            WHEN ends >= DATE '2021-06-01' THEN 'Compliant < 6 Months'
            ELSE if(ends >= DATE '2021-04-17', 'Overdue < 60 Days', 'Overdue')
       END AS status,
       coalesce(made, DATE '2099-01-01') AS plan_date, coalesce(ends, DATE '2099-01-01') AS expiry
FROM required LEFT JOIN plans USING (people_id, kind, service)
