-- Contracts upserted with the latest changes of extract 21 (a contract whose latest changes tie appears repeatedly).
WITH u AS (SELECT DISTINCT * FROM contract_updates WHERE BATCH_ID = 21 AND CONTRACTNO IS NOT NULL),
w AS (SELECT * FROM u QUALIFY rank() OVER (PARTITION BY CONTRACTNO ORDER BY UPDATED_AT DESC) = 1)
SELECT CONTRACTNO, CUSTID, BRID, CUSTTYPE, STATUS, AMOUNT, CREATEDATE FROM contracts c
WHERE NOT EXISTS (SELECT 1 FROM w WHERE w.CONTRACTNO = c.CONTRACTNO)
UNION ALL
SELECT CONTRACTNO, CUSTID, BRID, CUSTTYPE, STATUS, AMOUNT, CREATEDATE FROM w
