-- Contracts left-joined to customers with the audit defaults; code columns dropped.
SELECT c.CUSTID, c.CONTRACTNO, c.AMOUNT, c.CREATEDATE, u.FULLNAME,
       coalesce(u.USERMODIFY, 'UNKNOWN') AS USERMODIFY,
       coalesce(u.MODIFYDATE, TIMESTAMP '2024-08-22 00:00:00') AS MODIFYDATE
FROM contracts c LEFT JOIN customers u ON c.CUSTID = u.CUSTID
