SELECT row_id,
       coalesce(trim(list_filter(cells, lambda cell: contains(cell, '@'))[-1], ' '), '') AS email,
       coalesce(trim(list_filter(cells, lambda cell: contains(cell, 'Tel'))[-1], ' '), '') AS phone,
       coalesce(trim(list_filter(cells, lambda cell: contains(cell, ';'))[-1], ' '), '') AS address,
       coalesce(string_split(trim(list_filter(cells, lambda cell: contains(cell, ';'))[-1], ' '), ';')[-1], '')
           AS postal_code
FROM contacts
