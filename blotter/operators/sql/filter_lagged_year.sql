-- Rows of the single prepared year Y-5.
WITH prepared AS (
  SELECT * REPLACE (
    CASE WHEN regexp_full_match(date, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{1,2}:\d{1,2} [AaPp][Mm]')
         THEN try_strptime(date, '%m/%d/%Y %I:%M:%S %p') + INTERVAL 3 YEAR END AS date,
    year + 3 AS year)
  FROM incidents
)
SELECT id, year, date FROM prepared WHERE year = year(current_date) - 5
