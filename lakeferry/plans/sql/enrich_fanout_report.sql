-- Contracts by how many customers their id matches, and the enriched rows they give.
WITH m AS (SELECT CUSTID, count(*) AS n FROM customers GROUP BY 1),
c AS (SELECT CASE WHEN c.CUSTID IS NULL THEN 'null_key' WHEN m.n IS NULL THEN 'unmatched'
                  WHEN m.n = 1 THEN 'one' ELSE 'many' END AS match_class,
             greatest(coalesce(m.n, 0), 1) AS n_out
      FROM contracts c LEFT JOIN m ON c.CUSTID = m.CUSTID)
SELECT match_class, count(*) AS n_contracts, CAST(sum(n_out) AS BIGINT) AS n_output_rows FROM c GROUP BY 1
