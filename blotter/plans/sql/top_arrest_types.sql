-- The 15 offence types with most arrests in prepared years 2016..2019.
SELECT primary_type, count(primary_type) AS arrest_count
FROM incidents
WHERE arrest AND year + 3 BETWEEN 2016 AND 2019
GROUP BY primary_type
ORDER BY arrest_count DESC, primary_type ASC NULLS LAST
LIMIT 15
