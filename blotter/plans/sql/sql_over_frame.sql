-- Trailing-year theft locations, the SQL report run over a frame with a bound year.
SELECT location_description, count(*) AS count
FROM incidents
WHERE primary_type = 'THEFT' AND year + 3 BETWEEN year(current_date) - 3 AND year(current_date)
GROUP BY location_description
ORDER BY count DESC, location_description ASC NULLS LAST
LIMIT 10
