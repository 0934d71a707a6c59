-- The yearly totals and the top theft locations as (report, group_key, n) rows.
WITH yearly AS (
  SELECT 'yearly_totals' AS report, CAST(year + 3 AS VARCHAR) AS group_key, count(*) AS n
  FROM incidents WHERE year IS NOT NULL GROUP BY year),
theft AS (
  SELECT 'top_theft_locations' AS report, location_description AS group_key, count(*) AS n
  FROM incidents
  WHERE primary_type = 'THEFT' AND year + 3 BETWEEN year(current_date) - 3 AND year(current_date)
  GROUP BY location_description
  ORDER BY n DESC, group_key ASC NULLS LAST LIMIT 10)
SELECT * FROM yearly UNION ALL SELECT * FROM theft
