-- Arrests per offence type in prepared years 2016..2019, every type present.
SELECT primary_type, count(primary_type) AS arrest_count
FROM incidents
WHERE arrest AND year + 3 BETWEEN 2016 AND 2019
GROUP BY primary_type
