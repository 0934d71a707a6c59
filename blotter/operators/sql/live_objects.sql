-- Object versions finalized and never deleted, with their finalize size and time.
WITH e AS (SELECT DISTINCT * FROM object_events)
SELECT bucket, name, generation,
       arg_min(size_bytes, object_time) FILTER (WHERE event_type = 'OBJECT_FINALIZE') AS size_bytes,
       min(object_time) FILTER (WHERE event_type = 'OBJECT_FINALIZE') AS object_time
FROM e
GROUP BY bucket, name, generation
HAVING count(*) FILTER (WHERE event_type = 'OBJECT_FINALIZE') > 0
   AND count(*) FILTER (WHERE event_type = 'OBJECT_DELETE') = 0
