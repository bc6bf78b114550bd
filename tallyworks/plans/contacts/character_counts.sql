-- U+1E9A is the one further character whose upper case contains an A.
SELECT doc_id, coalesce(len(regexp_extract_all(text, '[aA\x{1E9A}]')), 0) AS occurrences FROM documents
