-- Non-null offence types per month of the single prepared year Y-5; no date is the null month.
WITH prepared AS (
  SELECT * REPLACE (
    CASE WHEN regexp_full_match(date, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{1,2}:\d{1,2} [AaPp][Mm]')
         THEN try_strptime(date, '%m/%d/%Y %I:%M:%S %p') + INTERVAL 3 YEAR END AS date,
    year + 3 AS year)
  FROM incidents
)
SELECT CAST(month(date) AS INTEGER) AS month, count(primary_type) AS total_crimes
FROM prepared
WHERE year = year(current_date) - 5
GROUP BY 1
ORDER BY 1 NULLS FIRST
