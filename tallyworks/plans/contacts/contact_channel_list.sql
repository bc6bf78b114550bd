WITH channels (block_no, channel, marker) AS (VALUES (1, 'email', '@'), (2, 'phone', 'Tel'), (3, 'address', ';'))
SELECT block_no, row_id, account_id, channel,
       trim(list_filter(cells, lambda cell: contains(cell, marker))[-1], ' ') AS detail,
       if(channel = 'address', string_split(detail, ';')[-1], NULL) AS postal_code
FROM contacts, channels
WHERE detail IS NOT NULL
