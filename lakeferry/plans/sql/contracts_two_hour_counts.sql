-- Contracts and amount per two-hour local interval.
SELECT time_bucket(INTERVAL 2 HOUR, CREATEDATE) AS interval_start,
       time_bucket(INTERVAL 2 HOUR, CREATEDATE) + INTERVAL 2 HOUR AS interval_end,
       count(*) AS n_contracts, sum(AMOUNT) AS total_amount
FROM contracts WHERE CREATEDATE IS NOT NULL GROUP BY 1, 2
