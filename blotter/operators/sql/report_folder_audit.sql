-- Per bucket and folder: live loadable files, a live _SUCCESS marker, newest file time.
WITH e AS (SELECT DISTINCT * FROM object_events),
v AS (
  SELECT bucket, name, min(object_time) FILTER (WHERE event_type = 'OBJECT_FINALIZE') AS object_time
  FROM e GROUP BY bucket, name, generation
  HAVING count(*) FILTER (WHERE event_type = 'OBJECT_FINALIZE') > 0
     AND count(*) FILTER (WHERE event_type = 'OBJECT_DELETE') = 0),
f AS (
  SELECT *, split_part(name, '/', 1) AS folder, split_part(name, '/', 2) AS file,
         NOT (starts_with(split_part(name, '/', 2), '_')
              OR starts_with(split_part(name, '/', 2), '.')) AS loadable
  FROM v WHERE len(string_split(name, '/')) = 2)
SELECT bucket, folder, count(*) FILTER (WHERE loadable) AS live_files,
       bool_or(file = '_SUCCESS') AS has_marker,
       max(object_time) FILTER (WHERE loadable) AS latest_file_time
FROM f GROUP BY bucket, folder
