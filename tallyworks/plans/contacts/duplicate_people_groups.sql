WITH RECURSIVE keys AS (
    SELECT people_id AS id, 'insurance ' || nullif(medicaid_number, '') AS key FROM people
    UNION ALL
    SELECT people_id, 'agency ' || nullif(agency_id_no, '') FROM people
),
ties AS (SELECT id, min(id) OVER (PARTITION BY key) AS other FROM keys WHERE key IS NOT NULL),
links AS (SELECT id, other FROM ties UNION SELECT other, id FROM ties),
reached AS (
    SELECT people_id AS id, people_id AS origin
    FROM people WHERE people_id NOT IN (SELECT id FROM links WHERE other < id)
    UNION
    SELECT other, origin FROM reached JOIN links USING (id) WHERE other > origin
),
grouped AS (SELECT id AS people_id, min(origin) AS canonical_id FROM reached GROUP BY id)
SELECT *, count(*) OVER (PARTITION BY canonical_id) AS group_size FROM grouped
