-- One row per contract and validation rule it breaks.
WITH k AS (SELECT DISTINCT CUSTID FROM customers),
r AS (SELECT c.CONTRACTNO, c.CUSTID, c.AMOUNT, c.CREATEDATE, k.CUSTID IS NOT NULL AS known
      FROM contracts c LEFT JOIN k ON c.CUSTID = k.CUSTID)
SELECT CONTRACTNO, 'null_custid' AS rule FROM r WHERE CUSTID IS NULL
UNION ALL SELECT CONTRACTNO, 'unknown_custid' FROM r WHERE CUSTID IS NOT NULL AND NOT known
UNION ALL SELECT CONTRACTNO, 'null_amount' FROM r WHERE AMOUNT IS NULL
UNION ALL SELECT CONTRACTNO, 'negative_amount' FROM r WHERE AMOUNT < 0
UNION ALL SELECT CONTRACTNO, 'null_createdate' FROM r WHERE CREATEDATE IS NULL
UNION ALL SELECT CONTRACTNO, 'legacy_createdate' FROM r WHERE CREATEDATE < TIMESTAMP '1900-01-01 00:00:00'
