WITH enrolments AS (
    SELECT DISTINCT client_people_id, program, program_start, program_end, lower(rtrim(program, ' ')) AS service
    FROM roster
    WHERE program_end >= DATE '2020-06-01'
      AND service IN ('intensive', 'community', 'community-self', 'home-staffed', 'home-visited', 'day', 'prevoc')
),
required AS (SELECT *, unnest(['notice', 'packet']) AS kind FROM enrolments),
newest AS (SELECT people_id, event_definition_id, CAST(max(actual_date) AS DATE) AS made FROM event_log GROUP BY ALL)
SELECT client_people_id, program, program_start, program_end, kind,
       if(made IS NULL, 'Missing', 'Compliant') AS status, coalesce(made, DATE '2099-01-01') AS plan_date
FROM required LEFT JOIN newest ON people_id = client_people_id AND event_definition_id = kind || '-1'
