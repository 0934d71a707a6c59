-- Incidents by prepared year and months from incident to first export, with running share.
WITH r AS (SELECT id, year + 3 AS year, try_strptime(updated_on, '%m/%d/%Y %I:%M:%S %p') AS u,
    CASE WHEN regexp_full_match(date, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{1,2}:\d{1,2} [AaPp][Mm]')
         THEN try_strptime(date, '%m/%d/%Y %I:%M:%S %p') END AS d FROM incidents),
  i AS (SELECT id, year, min((year(u) * 12 + month(u)) - (year(d) * 12 + month(d))) AS delay_months
        FROM r WHERE year IS NOT NULL AND d IS NOT NULL GROUP BY ALL),
  n AS (SELECT year, delay_months, count(*) AS incidents FROM i GROUP BY ALL)
SELECT year, delay_months, incidents,
  sum(incidents) OVER (PARTITION BY year ORDER BY delay_months)::BIGINT AS exported,
  sum(incidents) OVER (PARTITION BY year ORDER BY delay_months)
    / sum(incidents) OVER (PARTITION BY year) AS share
FROM n
