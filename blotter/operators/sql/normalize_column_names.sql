-- The incident columns in order, with every space replaced by an underscore.
SELECT CAST(ordinal_position AS INTEGER) AS position, column_name AS name,
       replace(column_name, ' ', '_') AS normalized
FROM information_schema.columns
WHERE table_name = 'incidents'
