-- Enriched contracts of local days 2024-03-01 to 2024-03-31 with their day.
SELECT c.CUSTID, c.CONTRACTNO, c.AMOUNT, c.CREATEDATE, u.FULLNAME,
       coalesce(u.USERMODIFY, 'UNKNOWN') AS USERMODIFY,
       coalesce(u.MODIFYDATE, TIMESTAMP '2024-08-22 00:00:00') AS MODIFYDATE,
       CAST(c.CREATEDATE AS DATE) AS ds
FROM contracts c LEFT JOIN customers u ON c.CUSTID = u.CUSTID
WHERE CAST(c.CREATEDATE AS DATE) BETWEEN DATE '2024-03-01' AND DATE '2024-03-31'
