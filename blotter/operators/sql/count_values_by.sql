-- Non-null primary_type per location_description; a group can count 0.
SELECT location_description, count(primary_type) AS n FROM incidents GROUP BY location_description
