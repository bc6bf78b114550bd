WITH areas AS (SELECT sheet_id, area_no, flatten(list(cells ORDER BY row_id)) AS cells FROM contacts GROUP BY ALL)
SELECT sheet_id, area_no,
       coalesce(trim(list_filter(cells, lambda cell: contains(cell, '@'))[-1], ' '), '') AS email,
       coalesce(trim(list_filter(cells, lambda cell: contains(cell, 'Tel'))[-1], ' '), '') AS phone
FROM areas
