-- Leftovers of unfinished staging writes per dataset.
WITH s AS (SELECT *, string_split(object_key, '/') AS seg FROM lake_objects WHERE bucket = 'lake-stage')
SELECT seg[1] AS dataset, count(*) AS n_objects, sum(size_bytes) AS total_bytes, max(last_modified) AS latest
FROM s WHERE list_contains(seg, '_temporary') GROUP BY 1
