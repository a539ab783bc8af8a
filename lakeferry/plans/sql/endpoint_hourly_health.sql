-- Checks and useful answers per endpoint and UTC hour.
WITH t AS (
  SELECT api, checked_at,
         CASE WHEN json_valid(body) THEN
              CASE WHEN api = 'quote_health'
                   THEN json_type(body) = 'OBJECT'
                        AND coalesce(json_type(body, '$.finance') = 'OBJECT', false)
                        AND coalesce(json_type(body, '$.finance.result') = 'NULL', false)
                   ELSE json_type(body) = 'OBJECT'
                        AND coalesce(json_type(body, '$.country') = 'VARCHAR', false)
                        AND json_extract_string(body, '$.country') <> '' END
              ELSE false END AS ok
  FROM api_payloads)
SELECT api, to_timestamp(floor(epoch(checked_at) / 3600) * 3600) AS hour,
       count(*) AS n_checks, count_if(ok) AS n_ok
FROM t GROUP BY ALL
