-- The 15 locations with the fewest rows, among locations present.
SELECT location_description, count(*) AS n FROM incidents GROUP BY location_description
ORDER BY n ASC, location_description ASC NULLS LAST LIMIT 15
