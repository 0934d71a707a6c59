-- Export lines bound by header name, every field as text; bad quoting or field counts dropped.
WITH l AS (
  SELECT file_name, line_number, line,
    CASE WHEN ends_with(t0, chr(13)) THEN left(t0, length(t0) - 1) ELSE t0 END AS text
  FROM (SELECT *, CASE WHEN starts_with(line, chr(65279)) THEN substr(line, 2) ELSE line END AS t0
        FROM export_lines)),
v AS (
  SELECT *, list_transform(regexp_extract_all(',' || text, ',("(?:[^"]|"")*"|[^,]*)', 1),
           lambda f: CASE WHEN starts_with(f, '"') THEN replace(f[2:-2], '""', '"') ELSE f END) AS vals,
         regexp_full_match(text, '(?:"(?:[^"]|"")*"|[^,"][^,]*|)(?:,(?:"(?:[^"]|"")*"|[^,"][^,]*|))*') AS ok
  FROM l),
h AS (
  SELECT file_name, text AS header_text,
         list_transform(vals, lambda n: replace(lower(n), ' ', '_')) AS names
  FROM v WHERE line_number = 1),
b AS (
  SELECT v.*, h.header_text, h.names,
    CASE WHEN v.line_number = 1 OR v.text = h.header_text THEN 'header'
         WHEN v.text = '' THEN 'blank' ELSE 'data' END AS kind,
    nullif(vals[list_position(names, 'id')], '') AS id_text
  FROM v LEFT JOIN h USING (file_name)),
c AS (
  SELECT *,
    CASE WHEN kind <> 'data' THEN NULL
         WHEN NOT ok THEN 'unclosed_quote'
         WHEN names IS NULL OR len(vals) <> len(names) THEN 'field_count'
         WHEN id_text IS NULL OR NOT regexp_full_match(id_text, '[+-]?\d+')
              OR TRY_CAST(id_text AS BIGINT) IS NULL THEN 'bad_id' END AS reason
  FROM b)
SELECT file_name, line_number, nullif(vals[list_position(names, 'id')], '') AS id, nullif(vals[list_position(names, 'case_number')], '') AS case_number, nullif(vals[list_position(names, 'date')], '') AS date, nullif(vals[list_position(names, 'block')], '') AS block, nullif(vals[list_position(names, 'iucr')], '') AS iucr, nullif(vals[list_position(names, 'primary_type')], '') AS primary_type, nullif(vals[list_position(names, 'description')], '') AS description, nullif(vals[list_position(names, 'location_description')], '') AS location_description, nullif(vals[list_position(names, 'arrest')], '') AS arrest, nullif(vals[list_position(names, 'domestic')], '') AS domestic, nullif(vals[list_position(names, 'beat')], '') AS beat, nullif(vals[list_position(names, 'district')], '') AS district, nullif(vals[list_position(names, 'ward')], '') AS ward, nullif(vals[list_position(names, 'community_area')], '') AS community_area, nullif(vals[list_position(names, 'year')], '') AS year, nullif(vals[list_position(names, 'updated_on')], '') AS updated_on, nullif(vals[list_position(names, 'latitude')], '') AS latitude, nullif(vals[list_position(names, 'longitude')], '') AS longitude, nullif(vals[list_position(names, 'location')], '') AS location FROM c WHERE kind = 'data' AND (reason IS NULL OR reason = 'bad_id')
