-- Committed report files whose _SUCCESS marker wasn't announced within an hour.
WITH finals AS (
    SELECT *, string_split(name, '/') AS parts FROM object_events WHERE event_type = 'OBJECT_FINALIZE'
), files AS (
    SELECT bucket, parts[1] AS folder, name, generation, min(object_time) AS committed_at
    FROM finals
    WHERE len(parts) = 2 AND parts[1] <> '_temporary' AND left(parts[2], 1) NOT IN ('_', '.')
    GROUP BY ALL
)
SELECT * FROM files f
WHERE NOT EXISTS (
    SELECT 1 FROM finals m
    WHERE m.bucket = f.bucket AND m.name = f.folder || '/_SUCCESS' AND m.object_time >= f.committed_at
      AND m.event_time <= f.committed_at + INTERVAL 1 HOUR)
