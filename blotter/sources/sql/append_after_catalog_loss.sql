-- The yearly report appended, catalog entry lost, appended again: every row twice.
WITH y AS (SELECT year + 3 AS year, count(*) AS total_crimes FROM incidents
           WHERE year IS NOT NULL GROUP BY 1)
SELECT * FROM y UNION ALL SELECT * FROM y
