-- Enriched rows the warehouse can store, amounts rounded half up to 4 decimals.
WITH e AS (
  SELECT c.CUSTID, c.CONTRACTNO, c.AMOUNT, c.CREATEDATE, u.FULLNAME,
         coalesce(u.USERMODIFY, 'UNKNOWN') AS USERMODIFY,
         coalesce(u.MODIFYDATE, TIMESTAMP '2024-08-22 00:00:00') AS MODIFYDATE
  FROM contracts c LEFT JOIN customers u ON c.CUSTID = u.CUSTID)
SELECT CUSTID, CONTRACTNO, CAST(round(CAST(AMOUNT AS DECIMAL(38, 10)), 4) AS DECIMAL(19, 4)) AS AMOUNT,
       CREATEDATE, FULLNAME, USERMODIFY, MODIFYDATE
FROM e
WHERE coalesce(strlen(FULLNAME) <= 255, true) AND coalesce(strlen(USERMODIFY) <= 255, true)
  AND coalesce(abs(round(CAST(AMOUNT AS DECIMAL(38, 10)), 4)) < 1000000000000000, true)
