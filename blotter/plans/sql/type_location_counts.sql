-- Incidents per offence type and location over prepared years Y-3..Y.
SELECT primary_type, location_description, count(*) AS n
FROM incidents
WHERE year + 3 BETWEEN year(current_date) - 3 AND year(current_date)
GROUP BY primary_type, location_description
