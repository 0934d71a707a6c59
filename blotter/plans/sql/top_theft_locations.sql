-- The 10 locations with most thefts over the trailing four prepared years.
WITH prepared AS (
  SELECT * REPLACE (
    CASE WHEN regexp_full_match(date, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{1,2}:\d{1,2} [AaPp][Mm]')
         THEN try_strptime(date, '%m/%d/%Y %I:%M:%S %p') + INTERVAL 3 YEAR END AS date,
    year + 3 AS year)
  FROM incidents
)
SELECT location_description, count(*) AS count
FROM prepared
WHERE primary_type = 'THEFT' AND year BETWEEN year(current_date) - 3 AND year(current_date)
GROUP BY location_description
ORDER BY count DESC, location_description ASC NULLS LAST
LIMIT 10
