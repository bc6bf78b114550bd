SELECT row_id, coalesce(account_id, 0) AS account_id,
       list_transform(cells, lambda cell: coalesce(nullif(cell, ''), '0')) AS cells,
       coalesce(nullif(scope_field, ''), '0') AS scope_field
FROM contacts
