-- The contracts extract, unchanged.
SELECT * FROM contracts
