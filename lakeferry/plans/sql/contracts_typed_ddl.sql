-- Warehouse column types of the enriched dataset, in source order.
SELECT * FROM (VALUES
  (1, 'CUSTID', 'bigint', 'NUMBER(19)'),
  (2, 'CONTRACTNO', 'bigint', 'NUMBER(19)'),
  (3, 'AMOUNT', 'double', 'NUMBER(19,4)'),
  (4, 'CREATEDATE', 'timestamp_ntz', 'TIMESTAMP'),
  (5, 'FULLNAME', 'string', 'VARCHAR2(255)'),
  (6, 'USERMODIFY', 'string', 'VARCHAR2(255)'),
  (7, 'MODIFYDATE', 'timestamp_ntz', 'TIMESTAMP')
) AS t(position, column_name, spark_type, target_type)
