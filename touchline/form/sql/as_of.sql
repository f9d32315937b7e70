-- The time at which the raw tables were loaded.
SELECT TIMESTAMP '2025-01-18 12:00:00' AS moment
