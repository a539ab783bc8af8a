-- The ten customer ids with the largest total amount.
WITH t AS (SELECT CUSTID, sum(AMOUNT) AS total_amount FROM contracts
           WHERE CUSTID IS NOT NULL AND AMOUNT IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY total_amount DESC, CUSTID) AS INTEGER) AS rank, CUSTID, total_amount
FROM t QUALIFY rank <= 10
