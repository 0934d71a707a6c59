-- The five reports of the raw-table job; theft and monthly rows need a date.
WITH prepared AS (
  SELECT * REPLACE (
    CASE WHEN regexp_full_match(date, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{1,2}:\d{1,2} [AaPp][Mm]')
         THEN try_strptime(date, '%m/%d/%Y %I:%M:%S %p') + INTERVAL 3 YEAR END AS date,
    year + 3 AS year)
  FROM incidents
),
theft AS (
  SELECT 'top_theft_locations' AS report, location_description AS group_key, count(*) AS n
  FROM prepared
  WHERE primary_type = 'THEFT' AND year BETWEEN year(current_date) - 3 AND year(current_date) AND date IS NOT NULL
  GROUP BY location_description
  ORDER BY n DESC, group_key ASC NULLS LAST LIMIT 10),
monthly AS (
  SELECT 'monthly_totals' AS report, CAST(month(date) AS VARCHAR) AS group_key,
         count(primary_type) AS n
  FROM prepared WHERE year = year(current_date) - 5 AND date IS NOT NULL GROUP BY month(date)),
yearly AS (
  SELECT 'yearly_totals' AS report, CAST(year AS VARCHAR) AS group_key, count(*) AS n
  FROM prepared WHERE year IS NOT NULL GROUP BY year),
arrests AS (
  SELECT 'top_arrest_types' AS report, primary_type AS group_key, count(primary_type) AS n
  FROM prepared WHERE arrest AND year BETWEEN 2016 AND 2019
  GROUP BY primary_type
  ORDER BY n DESC, group_key ASC NULLS LAST LIMIT 15),
night AS (
  SELECT 'quietest_night_locations' AS report, location_description AS group_key, count(*) AS n
  FROM prepared WHERE hour(date) >= 22 OR hour(date) <= 4
  GROUP BY location_description
  ORDER BY n ASC, group_key ASC NULLS LAST LIMIT 15),
five AS (
  SELECT * FROM theft UNION ALL SELECT * FROM monthly UNION ALL SELECT * FROM yearly
  UNION ALL SELECT * FROM arrests UNION ALL SELECT * FROM night)
SELECT * FROM five
