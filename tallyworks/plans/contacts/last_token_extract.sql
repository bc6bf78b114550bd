SELECT row_id, coalesce(string_split(trim(scope_field, ' '), ';')[-1], '') AS last_token FROM contacts
