-- Theft locations and monthly totals recomputed for every as-of year 2004..2027.
WITH prepared AS (
  SELECT * REPLACE (
    CASE WHEN regexp_full_match(date, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{1,2}:\d{1,2} [AaPp][Mm]')
         THEN try_strptime(date, '%m/%d/%Y %I:%M:%S %p') + INTERVAL 3 YEAR END AS date,
    year + 3 AS year)
  FROM incidents
),
years AS (SELECT range AS y FROM range(2004, 2028)),
theft AS (
  SELECT y AS as_of_year, location_description, count(*) AS n
  FROM prepared JOIN years ON prepared.year BETWEEN y - 3 AND y
  WHERE primary_type = 'THEFT'
  GROUP BY y, location_description),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY as_of_year
                               ORDER BY n DESC, location_description ASC NULLS LAST) AS rn
  FROM theft)
SELECT CAST(as_of_year AS INTEGER) AS as_of_year, 'top_theft_locations' AS report,
       location_description AS group_key, n
FROM ranked WHERE rn <= 10
UNION ALL
SELECT CAST(y AS INTEGER), 'monthly_totals', CAST(month(date) AS VARCHAR), count(primary_type)
FROM prepared JOIN years ON prepared.year = y - 5
GROUP BY y, month(date)
