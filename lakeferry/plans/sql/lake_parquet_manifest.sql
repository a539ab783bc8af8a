-- Committed Parquet part files per staged dataset folder.
WITH s AS (SELECT *, string_split(object_key, '/') AS seg FROM lake_objects WHERE bucket = 'lake-stage')
SELECT seg[1] AS dataset, count(*) AS n_files, sum(size_bytes) AS total_bytes
FROM s
WHERE len(seg) >= 2 AND ends_with(object_key, '.parquet')
  AND NOT list_bool_or(list_transform(seg[2:], lambda x: starts_with(x, '_') OR starts_with(x, '.')))
GROUP BY 1
