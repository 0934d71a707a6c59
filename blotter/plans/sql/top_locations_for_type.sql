-- The 10 locations with most BATTERY incidents over the trailing four prepared years.
SELECT location_description, count(*) AS count
FROM incidents
WHERE primary_type = 'BATTERY' AND year + 3 BETWEEN year(current_date) - 3 AND year(current_date)
GROUP BY location_description
ORDER BY count DESC, location_description ASC NULLS LAST
LIMIT 10
