-- The newest present loadable file per bucket and folder, ties to the larger generation.
WITH e AS (
  SELECT DISTINCT * FROM object_events
  WHERE len(string_split(name, '/')) = 2
    AND NOT starts_with(split_part(name, '/', 2), '_')
    AND NOT starts_with(split_part(name, '/', 2), '.')),
v AS (
  SELECT bucket, name, generation,
         min(object_time) FILTER (WHERE event_type = 'OBJECT_FINALIZE') AS object_time
  FROM e GROUP BY bucket, name, generation
  HAVING count(*) FILTER (WHERE event_type = 'OBJECT_FINALIZE') > 0
     AND count(*) FILTER (WHERE event_type = 'OBJECT_DELETE') = 0),
r AS (
  SELECT *, split_part(name, '/', 1) AS folder,
         row_number() OVER (PARTITION BY bucket, split_part(name, '/', 1)
                            ORDER BY object_time DESC, generation DESC) AS rn
  FROM v)
SELECT bucket, folder, name, generation, object_time FROM r WHERE rn = 1
