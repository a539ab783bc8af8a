-- The twenty smallest contract numbers.
SELECT * FROM contracts ORDER BY CONTRACTNO LIMIT 20
