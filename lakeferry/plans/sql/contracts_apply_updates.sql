-- Contracts after merging every change extract: latest change (UPDATED_AT, then BATCH_ID) wins.
WITH u AS (SELECT DISTINCT * FROM contract_updates WHERE CONTRACTNO IS NOT NULL),
w AS (SELECT * FROM u QUALIFY row_number() OVER (PARTITION BY CONTRACTNO ORDER BY UPDATED_AT DESC, BATCH_ID DESC) = 1)
SELECT CONTRACTNO, CUSTID, BRID, CUSTTYPE, STATUS, AMOUNT, CREATEDATE FROM contracts c
WHERE NOT EXISTS (SELECT 1 FROM w WHERE w.CONTRACTNO = c.CONTRACTNO)
UNION ALL
SELECT CONTRACTNO, CUSTID, BRID, CUSTTYPE, STATUS, AMOUNT, CREATEDATE FROM w
