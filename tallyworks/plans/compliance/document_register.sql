WITH names AS (SELECT people_id, concat(last_name, ', ', first_name) AS name FROM people WHERE last_name IS NOT NULL)
SELECT event_log_id, e.people_id,
       if(event_definition_id = 'life-2', 'life-1', event_definition_id) AS canonical_type,
       event_name, program_name, CAST(actual_date AS DATE) AS plan_date,
       CAST(coalesce(expiration_date, actual_date + INTERVAL 12 MONTH) AS DATE) AS expiry,
       coalesce(approver.name, 'NO DATA') AS approved_by,
       coalesce(CAST(e.approved_date AS DATE), DATE '2099-01-01') AS approved_date,
       coalesce(author.name, 'NO DATA') AS staff
FROM event_log e
LEFT JOIN names approver ON approver.people_id = e.approved_by
LEFT JOIN names author ON author.people_id = e.staff_id
WHERE NOT starts_with(event_definition_id, 'note-')
