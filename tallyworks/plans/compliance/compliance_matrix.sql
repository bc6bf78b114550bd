WITH monitored AS (
    SELECT unnest(['intensive', 'community', 'community-self', 'home-staffed', 'home-visited', 'day', 'prevoc'])
),
enrolments AS MATERIALIZED (
    SELECT row_number() OVER () AS enrolment, *
    FROM (SELECT DISTINCT * FROM roster)
    WHERE program_end >= DATE '2020-06-01' AND lower(rtrim(program, ' ')) IN (FROM monitored)
),
names AS (SELECT people_id, concat(last_name, ', ', first_name) AS name FROM people WHERE last_name IS NOT NULL),
candidates AS (
    SELECT *, lower(rtrim(program_name, ' ')) AS made_by,
           unnest(CASE split_part(event_definition_id, '-', 1)
                      WHEN 'life' THEN ['annual', 'semi']
                      WHEN 'form' THEN ['money']
                      ELSE [split_part(event_definition_id, '-', 1)]
                  END) AS slot
    FROM event_log
    WHERE regexp_full_match(event_definition_id, '(care|protect|prevoc|intensive|home|community|day)-[12]')
       OR regexp_full_match(event_definition_id, '(money|life)-[123]|(notice|packet)-1')
       OR event_definition_id = 'form-1' AND len(list_filter(other_descriptions, lambda d: d ILIKE 'money%')) > 0
),
picks AS (
    SELECT c.people_id, slot, made_by, event_definition_id = 'form-1' AS is_form,
           slot IN ('care', 'annual', 'semi', 'notice', 'packet') AS keeps_ties,
           CAST(actual_date AS DATE) AS made,
           CAST(coalesce(expiration_date, actual_date + INTERVAL 12 MONTH) AS DATE) AS ends,
           approver.name AS signer, CAST(approved_date AS DATE) AS signed, author.name AS writer
    FROM candidates c
    LEFT JOIN names approver ON approver.people_id = c.approved_by
    LEFT JOIN names author ON author.people_id = c.staff_id
    WHERE slot <> 'money' OR made_by IS NULL OR made_by IN (FROM monitored)
    QUALIFY rank() OVER (
        PARTITION BY c.people_id, slot, if(keeps_ties, replace(event_definition_id, 'life-2', 'life-1'), NULL)
        ORDER BY coalesce(len(list_filter(other_descriptions, lambda d:
                     slot = 'semi' AND d ILIKE '%semi%'
                     OR slot = 'annual' AND (d ILIKE '%initial%' OR d ILIKE '%annual%'))), 0) > 0 DESC,
                 actual_date DESC NULLS LAST, if(keeps_ties, NULL, event_log_id) DESC
    ) = 1
),
required AS (
    SELECT enrolment, client_people_id, slot, lower(rtrim(program, ' ')) AS service,
           program_end <> DATE '2099-01-01' AS discharged,
           slot IN ('prevoc', 'intensive', 'home', 'community', 'day') AS is_plan,
           slot IN ('protect', 'money') AND service IN ('community', 'community-self', 'day')
               OR slot = 'protect' AND service = 'intensive' AS masked
    FROM enrolments,
         unnest(['care', 'protect', 'money', 'annual', 'semi', 'prevoc', 'intensive', 'home', 'community', 'day',
                 'notice', 'packet']) AS t(slot)
),
paired AS (
    SELECT r.*, p.* EXCLUDE (slot)
    FROM required r
    LEFT JOIN picks p ON p.people_id = r.client_people_id AND p.slot = r.slot AND (NOT is_plan OR made_by = service)
),
judged AS (
    SELECT enrolment, slot,
           CASE WHEN masked OR is_plan AND slot <> split_part(service, '-', 1) THEN 'N/A'
                WHEN is_plan AND discharged THEN 'N/A Discharged'
                WHEN made IS NULL THEN 'Missing'
                WHEN slot IN ('notice', 'packet') OR slot = 'care' AND ends > DATE '2021-06-15' THEN 'Compliant'
                WHEN slot = 'care' THEN if(discharged, 'N/A Discharged', 'Overdue')
                WHEN ends > DATE '2021-06-15' AND signer IS NULL AND NOT is_form THEN 'Incomplete'
                WHEN ends >= DATE '2021-12-01' THEN 'Compliant'
                WHEN ends >= DATE '2021-06-01' THEN 'Compliant < 6 Months'
                WHEN discharged THEN 'N/A Discharged'
                ELSE if(ends >= DATE '2021-04-17', 'Overdue < 60 Days', 'Overdue')
           END AS status,
           coalesce(if(masked, NULL, made), DATE '2099-01-01') AS plan_date,
           coalesce(if(masked, NULL, ends), DATE '2099-01-01') AS expiry,
           if(masked, 'N/A', coalesce(signer, 'NO DATA')) AS approved_by,
           coalesce(if(masked, NULL, signed), DATE '2099-01-01') AS approved_date,
           if(masked, 'N/A', coalesce(writer, 'NO DATA')) AS staff
    FROM paired
),
cycles AS (
    SELECT a.*, s.made AS semi_date, date_diff('month', DATE '2020-06-01', a.made) AS months_left
    FROM paired a JOIN paired s USING (enrolment)
    WHERE a.slot = 'annual' AND s.slot = 'semi'
),
reviewed AS (
    SELECT enrolment,
           CASE WHEN discharged THEN 'N/A Discharged'
                WHEN made IS NULL THEN 'Missing'
                WHEN months_left NOT BETWEEN 0 AND 12 THEN 'Overdue'
                ELSE if(months_left > 5 OR semi_date > made, 'Compliant', 'Semi-Annual Due')
           END AS status,
           CAST(if(made IS NULL, 0, if(discharged, 99, greatest(months_left, 0))) AS INTEGER) AS months_to_next,
           if(semi_date IS NULL OR semi_date < made, 1, 0) AS semi_outstanding,
           made AS annual_date, semi_date,
           coalesce(nullif(semi_date, made), DATE '2099-01-01') AS semi_plan_date,
           coalesce(made, DATE '2099-01-01') AS plan_date, coalesce(signer, 'NO DATA') AS approved_by,
           coalesce(signed, DATE '2099-01-01') AS approved_date, coalesce(writer, 'NO DATA') AS staff
    FROM cycles
)
SELECT DISTINCT * EXCLUDE (enrolment)
FROM enrolments
JOIN (SELECT enrolment, COLUMNS(* EXCLUDE (enrolment, slot)) AS 'care_\0'
      FROM judged WHERE slot = 'care') USING (enrolment)
JOIN (SELECT enrolment, COLUMNS(* EXCLUDE (enrolment, slot)) AS 'protect_\0'
      FROM judged WHERE slot = 'protect') USING (enrolment)
JOIN (SELECT enrolment, COLUMNS(* EXCLUDE (enrolment, slot)) AS 'money_\0'
      FROM judged WHERE slot = 'money') USING (enrolment)
JOIN (SELECT enrolment, COLUMNS(* EXCLUDE (enrolment)) AS 'life_\0' FROM reviewed) USING (enrolment)
JOIN (SELECT enrolment, COLUMNS(* EXCLUDE (enrolment, slot)) AS 'prevoc_\0'
      FROM judged WHERE slot = 'prevoc') USING (enrolment)
JOIN (SELECT enrolment, COLUMNS(* EXCLUDE (enrolment, slot)) AS 'intensive_\0'
      FROM judged WHERE slot = 'intensive') USING (enrolment)
JOIN (SELECT enrolment, COLUMNS(* EXCLUDE (enrolment, slot)) AS 'home_\0'
      FROM judged WHERE slot = 'home') USING (enrolment)
JOIN (SELECT enrolment, COLUMNS(* EXCLUDE (enrolment, slot)) AS 'community_\0'
      FROM judged WHERE slot = 'community') USING (enrolment)
JOIN (SELECT enrolment, COLUMNS(* EXCLUDE (enrolment, slot)) AS 'day_\0'
      FROM judged WHERE slot = 'day') USING (enrolment)
JOIN (SELECT enrolment, COLUMNS(* EXCLUDE (enrolment, slot, expiry)) AS 'notice_\0'
      FROM judged WHERE slot = 'notice') USING (enrolment)
JOIN (SELECT enrolment, COLUMNS(* EXCLUDE (enrolment, slot, expiry)) AS 'packet_\0'
      FROM judged WHERE slot = 'packet') USING (enrolment)
