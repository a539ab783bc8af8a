-- Per change extract: rows, late rows and the largest lag in days.
WITH t AS (SELECT BATCH_ID, CAST(DATE '2024-08-01' + (BATCH_ID - 1) AS DATE) AS batch_day,
                  CAST(UPDATED_AT AS DATE) AS upd FROM contract_updates)
SELECT BATCH_ID, batch_day, count(*) AS n_rows, count_if(upd < batch_day) AS n_late,
       CAST(max(CASE WHEN upd < batch_day THEN datediff('day', upd, batch_day) END) AS INTEGER) AS max_lag_days
FROM t GROUP BY 1, 2
