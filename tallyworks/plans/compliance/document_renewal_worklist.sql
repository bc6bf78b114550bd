WITH newest AS (
    SELECT people_id, split_part(event_definition_id, '-', 1) AS kind, event_log_id, staff_id,
           CAST(coalesce(expiration_date, actual_date + INTERVAL 12 MONTH) AS DATE) AS expiry
    FROM event_log
    WHERE actual_date IS NOT NULL
      AND kind IN ('care', 'protect', 'money', 'prevoc', 'intensive', 'home', 'community', 'day')
      AND people_id IN (SELECT client_people_id FROM roster WHERE program_end = DATE '2099-01-01')
    QUALIFY row_number() OVER (PARTITION BY people_id, kind ORDER BY actual_date DESC, event_log_id DESC) = 1
)
SELECT *, CAST(expiry - DATE '2021-06-15' AS INTEGER) AS days_left,
       row_number() OVER (PARTITION BY staff_id ORDER BY expiry, event_log_id) AS list_position
FROM newest
WHERE expiry BETWEEN DATE '2021-04-17' AND DATE '2021-11-30'
