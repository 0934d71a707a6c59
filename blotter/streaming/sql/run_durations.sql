-- Each committed report file with its earliest attempt of the day before.
WITH finals AS (
    SELECT DISTINCT bucket, name, generation, object_time, string_split(name, '/') AS parts
    FROM object_events
    WHERE event_type = 'OBJECT_FINALIZE'
), files AS (
    SELECT bucket, name, generation, parts, min(object_time) AS committed_at
    FROM finals
    WHERE len(parts) = 2 AND parts[1] <> '_temporary' AND left(parts[2], 1) NOT IN ('_', '.')
    GROUP BY ALL
)
SELECT f.bucket, f.parts[1] AS folder, f.name, f.generation, min(a.object_time) AS started_at, f.committed_at,
       date_diff('microsecond', min(a.object_time), f.committed_at) / 1e6 AS seconds
FROM files f
JOIN finals a ON a.bucket = f.bucket AND a.parts[1] = f.parts[1] AND a.parts[-1] = f.parts[-1]
WHERE list_contains(a.parts[2:-2], '_temporary') AND len(a.parts) > 2
  AND a.object_time BETWEEN f.committed_at - INTERVAL 24 HOUR AND f.committed_at
GROUP BY f.bucket, f.parts, f.name, f.generation, f.committed_at
