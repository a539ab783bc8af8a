-- Key checks over the staged enrichment.
WITH e AS (SELECT c.CONTRACTNO FROM contracts c LEFT JOIN customers u ON c.CUSTID = u.CUSTID),
s AS (SELECT count(*) AS n, count_if(CONTRACTNO IS NULL) AS nulls, count(CONTRACTNO) AS keyed,
             count(DISTINCT CONTRACTNO) AS distinct_keys FROM e)
SELECT 'contractno_not_null' AS "check", nulls AS n_failed FROM s
UNION ALL SELECT 'contractno_unique', keyed - distinct_keys FROM s
UNION ALL SELECT 'row_count_matches', abs(n - (SELECT count(*) FROM contracts)) FROM s
