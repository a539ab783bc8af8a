-- Per UTC hour: geolocation endpoints with a useful answer, and the first of them.
WITH t AS (
  SELECT api, to_timestamp(floor(epoch(checked_at) / 3600) * 3600) AS hour,
         CASE WHEN json_valid(body)
              THEN json_type(body) = 'OBJECT'
                   AND coalesce(json_type(body, '$.country') = 'VARCHAR', false)
                   AND json_extract_string(body, '$.country') <> ''
              ELSE false END AS ok
  FROM api_payloads WHERE starts_with(api, 'geo_')),
h AS (
  SELECT hour, coalesce(list_sort(list(DISTINCT api) FILTER (WHERE ok)), []::VARCHAR[]) AS available
  FROM t GROUP BY hour)
SELECT hour, available, coalesce(available[1], 'none') AS choice FROM h
