-- Versions with their spans; a column changed if no version of the previous time had its value.
WITH r AS (SELECT DISTINCT *, strptime(updated_on, '%m/%d/%Y %I:%M:%S %p') AS valid_from FROM incidents),
  t AS (SELECT id, valid_from, lead(valid_from) OVER w AS valid_to, lag(valid_from) OVER w AS before
        FROM (SELECT DISTINCT id, valid_from FROM r) WINDOW w AS (PARTITION BY id ORDER BY valid_from))
SELECT r.* EXCLUDE (valid_from), valid_from, valid_to,
  list_filter([CASE WHEN before IS NOT NULL AND NOT EXISTS (FROM r o WHERE o.id = r.id AND o.valid_from = t.before
      AND o.arrest IS NOT DISTINCT FROM r.arrest) THEN 'arrest' END,
    CASE WHEN before IS NOT NULL AND NOT EXISTS (FROM r o WHERE o.id = r.id AND o.valid_from = t.before
      AND o.beat IS NOT DISTINCT FROM r.beat) THEN 'beat' END,
    CASE WHEN before IS NOT NULL AND NOT EXISTS (FROM r o WHERE o.id = r.id AND o.valid_from = t.before
      AND o.block IS NOT DISTINCT FROM r.block) THEN 'block' END,
    CASE WHEN before IS NOT NULL AND NOT EXISTS (FROM r o WHERE o.id = r.id AND o.valid_from = t.before
      AND o.case_number IS NOT DISTINCT FROM r.case_number) THEN 'case_number' END,
    CASE WHEN before IS NOT NULL AND NOT EXISTS (FROM r o WHERE o.id = r.id AND o.valid_from = t.before
      AND o.date IS NOT DISTINCT FROM r.date) THEN 'date' END,
    CASE WHEN before IS NOT NULL AND NOT EXISTS (FROM r o WHERE o.id = r.id AND o.valid_from = t.before
      AND o.description IS NOT DISTINCT FROM r.description) THEN 'description' END,
    CASE WHEN before IS NOT NULL AND NOT EXISTS (FROM r o WHERE o.id = r.id AND o.valid_from = t.before
      AND o.district IS NOT DISTINCT FROM r.district) THEN 'district' END,
    CASE WHEN before IS NOT NULL AND NOT EXISTS (FROM r o WHERE o.id = r.id AND o.valid_from = t.before
      AND o.domestic IS NOT DISTINCT FROM r.domestic) THEN 'domestic' END,
    CASE WHEN before IS NOT NULL AND NOT EXISTS (FROM r o WHERE o.id = r.id AND o.valid_from = t.before
      AND o.iucr IS NOT DISTINCT FROM r.iucr) THEN 'iucr' END,
    CASE WHEN before IS NOT NULL AND NOT EXISTS (FROM r o WHERE o.id = r.id AND o.valid_from = t.before
      AND o.latitude IS NOT DISTINCT FROM r.latitude) THEN 'latitude' END,
    CASE WHEN before IS NOT NULL AND NOT EXISTS (FROM r o WHERE o.id = r.id AND o.valid_from = t.before
      AND o.location_description IS NOT DISTINCT FROM r.location_description) THEN 'location_description' END,
    CASE WHEN before IS NOT NULL AND NOT EXISTS (FROM r o WHERE o.id = r.id AND o.valid_from = t.before
      AND o.longitude IS NOT DISTINCT FROM r.longitude) THEN 'longitude' END,
    CASE WHEN before IS NOT NULL AND NOT EXISTS (FROM r o WHERE o.id = r.id AND o.valid_from = t.before
      AND o.primary_type IS NOT DISTINCT FROM r.primary_type) THEN 'primary_type' END,
    CASE WHEN before IS NOT NULL AND NOT EXISTS (FROM r o WHERE o.id = r.id AND o.valid_from = t.before
      AND o.year IS NOT DISTINCT FROM r.year) THEN 'year' END], lambda x: x IS NOT NULL) AS changed
FROM r JOIN t USING (id, valid_from)
