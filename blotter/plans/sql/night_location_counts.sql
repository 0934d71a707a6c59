-- Night-time (22:00 to 04:59:59) incidents per location, every location with any.
WITH prepared AS (
  SELECT * REPLACE (
    CASE WHEN regexp_full_match(date, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{1,2}:\d{1,2} [AaPp][Mm]')
         THEN try_strptime(date, '%m/%d/%Y %I:%M:%S %p') + INTERVAL 3 YEAR END AS date,
    year + 3 AS year)
  FROM incidents
)
SELECT location_description, count(*) AS location_count
FROM prepared
WHERE hour(date) >= 22 OR hour(date) <= 4
GROUP BY location_description
