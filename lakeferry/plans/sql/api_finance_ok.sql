-- Quote health checks whose finance.result is an explicit JSON null.
SELECT payload_id, api, checked_at
FROM api_payloads
WHERE CASE WHEN json_valid(body)
           THEN json_type(body) = 'OBJECT'
                AND coalesce(json_type(body, '$.finance') = 'OBJECT', false)
                AND coalesce(json_type(body, '$.finance.result') = 'NULL', false)
           ELSE false END
