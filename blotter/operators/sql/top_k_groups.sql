-- The 10 offence types with the most rows.
SELECT primary_type, count(*) AS n FROM incidents GROUP BY primary_type
ORDER BY n DESC, primary_type ASC NULLS LAST LIMIT 10
