-- Customer ids held by two or more rows.
SELECT CUSTID, count(*) AS n_rows FROM customers GROUP BY 1 HAVING count(*) >= 2
