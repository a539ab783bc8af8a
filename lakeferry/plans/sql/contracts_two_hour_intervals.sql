-- Each contract's two-hour local interval.
SELECT CONTRACTNO, time_bucket(INTERVAL 2 HOUR, CREATEDATE) AS interval_start,
       time_bucket(INTERVAL 2 HOUR, CREATEDATE) + INTERVAL 2 HOUR AS interval_end
FROM contracts WHERE CREATEDATE IS NOT NULL
