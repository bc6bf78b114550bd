WITH enrolments AS (
    SELECT DISTINCT client_people_id, program, program_start, program_end, lower(rtrim(program, ' ')) AS service
    FROM roster
    WHERE program_end >= DATE '2020-06-01'
      AND service IN ('intensive', 'community', 'community-self', 'home-staffed', 'home-visited', 'day', 'prevoc')
),
reviews AS (
    SELECT people_id, event_definition_id = 'life-3' AS series, CAST(actual_date AS DATE) AS made,
           coalesce(len(list_filter(other_descriptions, lambda d: d ILIKE '%initial%' OR d ILIKE '%annual%')), 0) > 0
               AS is_annual,
           coalesce(len(list_filter(other_descriptions, lambda d: d ILIKE '%semi%')), 0) > 0 AS is_semi
    FROM event_log
    WHERE event_definition_id IN ('life-1', 'life-2', 'life-3')
),
picks AS (
    SELECT people_id,
           if(bool_or(is_annual), max(made) FILTER (is_annual), max(made)) AS annual_date,
           if(bool_or(is_semi), max(made) FILTER (is_semi), max(made)) AS semi_date
    FROM reviews
    GROUP BY people_id, series
),
paired AS (
    SELECT e.*, a.annual_date, s.semi_date, program_end <> DATE '2099-01-01' AS discharged,
           date_diff('month', DATE '2020-06-01', a.annual_date) AS months_left
    FROM enrolments e
    LEFT JOIN picks a ON a.people_id = client_people_id
    LEFT JOIN picks s ON s.people_id = client_people_id
)
SELECT DISTINCT client_people_id, program, program_start, program_end, annual_date, semi_date,
       CASE WHEN discharged THEN 'N/A Discharged'
            WHEN annual_date IS NULL THEN 'Missing'
            WHEN months_left NOT BETWEEN 0 AND 12 THEN 'Overdue'
            ELSE if(months_left > 5 OR semi_date > annual_date, 'Compliant', 'Semi-Annual Due')
       END AS status,
       CAST(if(annual_date IS NULL, 0, if(discharged, 99, greatest(months_left, 0))) AS INTEGER) AS months_to_next
FROM paired
