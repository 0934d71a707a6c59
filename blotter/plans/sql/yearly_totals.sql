-- Rows per non-null prepared year.
SELECT year + 3 AS year, count(*) AS total_crimes
FROM incidents
WHERE year IS NOT NULL
GROUP BY 1
ORDER BY 1
