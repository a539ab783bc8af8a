-- Base extract and change extracts as one bag of rows, tagged by source.
SELECT CONTRACTNO, CUSTID, BRID, CUSTTYPE, STATUS, AMOUNT, CREATEDATE, 'contracts' AS source FROM contracts
UNION ALL
SELECT CONTRACTNO, CUSTID, BRID, CUSTTYPE, STATUS, AMOUNT, CREATEDATE, 'contract_updates' FROM contract_updates
