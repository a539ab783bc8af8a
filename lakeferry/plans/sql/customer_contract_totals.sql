-- Contracts and amount per customer id.
SELECT CUSTID, count(*) AS n_contracts, sum(AMOUNT) AS total_amount FROM contracts GROUP BY 1
