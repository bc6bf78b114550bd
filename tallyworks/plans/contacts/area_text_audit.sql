WITH tokens AS (
    SELECT *, list_filter(string_split_regex(scope_field, '[ ;]'), lambda t: t NOT IN ('sf', 'sm', 'acres', 'hectares'))
               AS kept
    FROM contacts
),
audited AS (
    SELECT *, if(scope_field IS NULL, NULL, regexp_replace(coalesce(array_to_string(kept, ''), ''), '[,0-9]', '', 'g'))
               AS offending_text
    FROM tokens
)
SELECT row_id, offending_text FROM audited
