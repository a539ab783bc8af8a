-- Geolocation checks whose JSON body names a non-empty country.
SELECT payload_id, api, checked_at, json_extract_string(body, '$.country') AS country
FROM api_payloads
WHERE CASE WHEN json_valid(body)
           THEN json_type(body) = 'OBJECT'
                AND coalesce(json_type(body, '$.country') = 'VARCHAR', false)
                AND json_extract_string(body, '$.country') <> ''
           ELSE false END
