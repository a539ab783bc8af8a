-- Row count of every raw input table.
SELECT 'contracts' AS table_name, count(*) AS n_rows FROM contracts
UNION ALL SELECT 'customers', count(*) FROM customers
UNION ALL SELECT 'contract_updates', count(*) FROM contract_updates
UNION ALL SELECT 'chart_responses', count(*) FROM chart_responses
UNION ALL SELECT 'api_payloads', count(*) FROM api_payloads
UNION ALL SELECT 'lake_objects', count(*) FROM lake_objects
UNION ALL SELECT 'watchlist', count(*) FROM watchlist
