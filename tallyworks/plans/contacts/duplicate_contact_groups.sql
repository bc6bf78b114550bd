WITH RECURSIVE keys AS (
    SELECT row_id AS id, 'mail ' || translate(
               trim(list_filter(cells, lambda cell: contains(cell, '@'))[-1], ' '),
               'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM contacts
    UNION ALL
    SELECT row_id, 'phone ' || nullif(
               regexp_replace(list_filter(cells, lambda cell: contains(cell, 'Tel'))[-1], '[^0-9]', '', 'g'), '')
    FROM contacts
),
ties AS (SELECT id, min(id) OVER (PARTITION BY key) AS other FROM keys WHERE key IS NOT NULL),
links AS (SELECT id, other FROM ties UNION SELECT other, id FROM ties),
reached AS (
    SELECT row_id AS id, row_id AS origin
    FROM contacts WHERE row_id NOT IN (SELECT id FROM links WHERE other < id)
    UNION
    SELECT other, origin FROM reached JOIN links USING (id) WHERE other > origin
),
grouped AS (SELECT id AS row_id, min(origin) AS group_id FROM reached GROUP BY id)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size FROM grouped
