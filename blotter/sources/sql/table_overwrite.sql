-- Rows per stored year partition of the raw table, the null year included.
SELECT year + 3 AS year, count(*) AS "rows" FROM incidents GROUP BY 1
