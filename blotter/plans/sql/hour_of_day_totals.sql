-- Rows per hour of the prepared date; no date is the null hour.
WITH prepared AS (
  SELECT * REPLACE (
    CASE WHEN regexp_full_match(date, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{1,2}:\d{1,2} [AaPp][Mm]')
         THEN try_strptime(date, '%m/%d/%Y %I:%M:%S %p') + INTERVAL 3 YEAR END AS date,
    year + 3 AS year)
  FROM incidents
)
SELECT CAST(hour(date) AS INTEGER) AS hour, count(*) AS n
FROM prepared
GROUP BY 1
ORDER BY 1 NULLS FIRST
