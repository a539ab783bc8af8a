-- Contracts, null amounts and amount per local creation day.
SELECT CAST(CREATEDATE AS DATE) AS day, count(*) AS n_contracts,
       count_if(AMOUNT IS NULL) AS n_amount_null, sum(AMOUNT) AS total_amount
FROM contracts GROUP BY 1
