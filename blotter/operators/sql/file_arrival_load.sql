-- Loadable report file versions, their destination folder and finalize deliveries.
SELECT bucket, name, generation, split_part(name, '/', 1) AS destination,
       min(object_time) AS object_time, count(*) AS deliveries
FROM object_events
WHERE event_type = 'OBJECT_FINALIZE'
  AND len(string_split(name, '/')) = 2
  AND NOT starts_with(split_part(name, '/', 2), '_')
  AND NOT starts_with(split_part(name, '/', 2), '.')
GROUP BY bucket, name, generation
