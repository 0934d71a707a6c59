-- Rows per location_description, null a group.
SELECT location_description, count(*) AS n FROM incidents GROUP BY location_description
