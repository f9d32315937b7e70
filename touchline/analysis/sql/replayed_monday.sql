-- The Monday that replayed_week looks from.
SELECT TIMESTAMP '2025-01-06' AS moment
