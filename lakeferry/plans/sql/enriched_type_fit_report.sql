-- Per enriched column: warehouse type, nulls and values the type cannot hold.
WITH e AS (
  SELECT c.CUSTID, c.CONTRACTNO, c.AMOUNT, c.CREATEDATE, u.FULLNAME,
         coalesce(u.USERMODIFY, 'UNKNOWN') AS USERMODIFY,
         coalesce(u.MODIFYDATE, TIMESTAMP '2024-08-22 00:00:00') AS MODIFYDATE
  FROM contracts c LEFT JOIN customers u ON c.CUSTID = u.CUSTID)
SELECT 'CUSTID' AS column_name, 'NUMBER(19)' AS target_type, count_if(CUSTID IS NULL) AS n_null, 0 AS n_unfit FROM e
UNION ALL SELECT 'CONTRACTNO', 'NUMBER(19)', count_if(CONTRACTNO IS NULL), 0 FROM e
UNION ALL SELECT 'AMOUNT', 'NUMBER(19,4)', count_if(AMOUNT IS NULL),
                 count_if(abs(round(CAST(AMOUNT AS DECIMAL(38, 10)), 4)) >= 1000000000000000) FROM e
UNION ALL SELECT 'CREATEDATE', 'TIMESTAMP', count_if(CREATEDATE IS NULL), 0 FROM e
UNION ALL SELECT 'FULLNAME', 'VARCHAR2(255)', count_if(FULLNAME IS NULL), count_if(strlen(FULLNAME) > 255) FROM e
UNION ALL SELECT 'USERMODIFY', 'VARCHAR2(255)', count_if(USERMODIFY IS NULL), count_if(strlen(USERMODIFY) > 255) FROM e
UNION ALL SELECT 'MODIFYDATE', 'TIMESTAMP', count_if(MODIFYDATE IS NULL), 0 FROM e
