-- Row counts of the two extracted tables.
SELECT 'contracts' AS table_name, count(*) AS n_rows FROM contracts
UNION ALL SELECT 'customers', count(*) FROM customers
