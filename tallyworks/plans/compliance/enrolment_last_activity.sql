SELECT client_people_id, program, program_start, program_end, event_log_id, CAST(actual_date AS DATE) AS event_date,
       CAST(DATE '2021-06-15' - event_date AS INTEGER) AS days_silent
FROM roster
LEFT JOIN event_log ON people_id = client_people_id AND lower(rtrim(program_name, ' ')) = lower(rtrim(program, ' '))
                   AND actual_date < TIMESTAMP '2021-06-16'
WHERE program_end = DATE '2099-01-01'
QUALIFY row_number() OVER (
    PARTITION BY client_people_id, program, program_start ORDER BY actual_date DESC, event_log_id DESC
) = 1
