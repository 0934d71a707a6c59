-- The theft-locations report chosen by name, as (report, group_key, n).
SELECT 'top_theft_locations' AS report, location_description AS group_key, count(*) AS n
FROM incidents
WHERE primary_type = 'THEFT' AND year + 3 BETWEEN year(current_date) - 3 AND year(current_date)
GROUP BY location_description
ORDER BY n DESC, group_key ASC NULLS LAST
LIMIT 10
