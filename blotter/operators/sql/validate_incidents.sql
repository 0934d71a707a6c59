-- Rows failing validation: id, updated_on and the sorted reasons.
WITH r AS (
  SELECT id, updated_on,
    CASE WHEN regexp_full_match(date, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{1,2}:\d{1,2} [AaPp][Mm]')
         THEN try_strptime(date, '%m/%d/%Y %I:%M:%S %p') END AS parsed,
    date, year, primary_type, location_description, arrest
  FROM incidents),
f AS (
  SELECT id, updated_on, list_sort(list_filter([
    CASE WHEN date IS NULL OR trim(date, E' \t\n\r\x0B\f') = '' THEN 'date_missing' END,
    CASE WHEN NOT (date IS NULL OR trim(date, E' \t\n\r\x0B\f') = '') AND parsed IS NULL THEN 'date_invalid' END,
    CASE WHEN year IS NULL THEN 'year_missing' END,
    CASE WHEN year IS NOT NULL AND parsed IS NOT NULL AND year <> year(parsed) THEN 'year_mismatch' END,
    CASE WHEN primary_type IS NULL OR trim(primary_type, E' \t\n\r\x0B\f') = '' THEN 'type_missing' END,
    CASE WHEN location_description IS NULL OR trim(location_description, E' \t\n\r\x0B\f') = '' THEN 'location_missing' END,
    CASE WHEN arrest IS NULL THEN 'arrest_missing' END], lambda x: x IS NOT NULL)) AS reasons
  FROM r)
SELECT * FROM f WHERE len(reasons) > 0
