WITH enrolled AS (
    SELECT DISTINCT client_people_id AS people_id,
           CAST(unnest(generate_series(program_start, least(program_end, DATE '2021-06-15'), INTERVAL 1 DAY)) AS DATE)
               AS day
    FROM roster
    WHERE client_people_id IS NOT NULL AND program_end IS NOT NULL
),
exposed AS (
    SELECT *, day - CAST(row_number() OVER (PARTITION BY people_id ORDER BY day) AS INTEGER) AS run
    FROM enrolled
    WHERE NOT EXISTS (
        SELECT 1 FROM event_log e
        WHERE e.people_id = enrolled.people_id AND event_definition_id IN ('care-1', 'care-2')
          AND day >= CAST(actual_date AS DATE)
          AND day < CAST(coalesce(expiration_date, actual_date + INTERVAL 12 MONTH) AS DATE)
    )
)
SELECT people_id, min(day) AS gap_start, max(day) AS gap_end, CAST(count(*) AS INTEGER) AS gap_days
FROM exposed
GROUP BY people_id, run
