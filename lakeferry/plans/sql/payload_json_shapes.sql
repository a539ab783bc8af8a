-- Raw health-check bodies per endpoint and shape.
SELECT api,
       CASE WHEN body IS NULL THEN 'null_body'
            WHEN regexp_matches(body, '^\s*$') THEN 'empty'
            WHEN NOT json_valid(body) THEN 'not_json'
            WHEN json_type(body) = 'OBJECT' THEN 'object'
            ELSE 'other_json' END AS shape,
       count(*) AS n
FROM api_payloads GROUP BY ALL
