-- The landings of company files whose payload is one complete JSON object.
SELECT *
FROM raw_documents
WHERE ends_with(file_name, '_companyfacts.json')
    AND CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END
