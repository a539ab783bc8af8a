-- Per UTC day: quote health checks, ready answers and the first ready time.
WITH t AS (
  SELECT checked_at, CAST(timezone('UTC', checked_at) AS DATE) AS day,
         CASE WHEN json_valid(body)
              THEN json_type(body) = 'OBJECT'
                   AND coalesce(json_type(body, '$.finance') = 'OBJECT', false)
                   AND coalesce(json_type(body, '$.finance.result') = 'NULL', false)
              ELSE false END AS ok
  FROM api_payloads WHERE api = 'quote_health')
SELECT day, count(*) AS n_checks, count_if(ok) AS n_ready,
       min(checked_at) FILTER (WHERE ok) AS first_ready_at
FROM t GROUP BY day
