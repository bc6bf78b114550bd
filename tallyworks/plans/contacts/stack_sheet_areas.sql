SELECT row_id, sheet_id, area_no,
       row_number() OVER (PARTITION BY sheet_id ORDER BY area_no, row_id) AS stacked_row,
       list_resize(cells, max(len(cells)) OVER (PARTITION BY sheet_id)) AS cells
FROM contacts
