-- Each contract's local day interval.
SELECT CONTRACTNO, CREATEDATE, CAST(CAST(CREATEDATE AS DATE) AS TIMESTAMP) AS interval_start,
       CAST(CAST(CREATEDATE AS DATE) AS TIMESTAMP) + INTERVAL 1 DAY AS interval_end
FROM contracts WHERE CREATEDATE IS NOT NULL
