-- One row per notification id; redeliveries are verbatim copies.
SELECT DISTINCT * FROM object_events
