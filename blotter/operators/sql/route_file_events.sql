-- Per distinct notification: load (with its folder as destination) or why it is skipped.
WITH e AS (SELECT DISTINCT event_id, event_type, bucket, name FROM object_events),
s AS (SELECT *, string_split(name, '/') AS seg FROM e),
r AS (
  SELECT event_id, bucket, name, seg,
    CASE WHEN event_type <> 'OBJECT_FINALIZE' THEN 'ignore_event'
         WHEN len(seg) = 1 THEN 'skip_top_level'
         WHEN list_contains(seg, '_temporary') THEN 'skip_temporary'
         WHEN len(seg) > 2 THEN 'skip_deep'
         WHEN starts_with(seg[2], '_') OR starts_with(seg[2], '.') THEN 'skip_marker'
         ELSE 'load' END AS action
  FROM s)
SELECT event_id, bucket, name, action, CASE WHEN action = 'load' THEN seg[1] END AS destination
FROM r
