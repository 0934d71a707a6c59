-- One row per distinct incident row.
SELECT DISTINCT * FROM incidents
