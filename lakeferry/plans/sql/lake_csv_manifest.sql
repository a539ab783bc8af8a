-- Committed CSV exports per symbol folder <symbol>/formatted_prices/.
WITH s AS (SELECT *, string_split(object_key, '/') AS seg FROM lake_objects WHERE bucket = 'market-data')
SELECT seg[1] AS symbol, count(*) AS n_files, sum(size_bytes) AS total_bytes, min(path) AS first_path
FROM s
WHERE len(seg) >= 3 AND seg[2] = 'formatted_prices' AND ends_with(object_key, '.csv')
  AND NOT list_bool_or(list_transform(seg[3:], lambda x: starts_with(x, '_') OR starts_with(x, '.')))
GROUP BY 1
