-- The enrichment written as three files: file and row counts.
SELECT CAST(3 AS BIGINT) AS n_files, count(*) AS n_rows
FROM contracts c LEFT JOIN customers u ON c.CUSTID = u.CUSTID
