-- Per export file: line counts by outcome and the header's field count.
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
SELECT file_name, count(*) AS lines,
  count(*) FILTER (WHERE kind = 'header') AS headers,
  count(*) FILTER (WHERE kind = 'blank') AS blank,
  count(*) FILTER (WHERE kind = 'data' AND reason IS NOT NULL) AS rejected,
  count(*) FILTER (WHERE kind = 'data' AND reason IS NULL) AS accepted,
  CAST(max(len(names)) AS INTEGER) AS columns
FROM c GROUP BY file_name
