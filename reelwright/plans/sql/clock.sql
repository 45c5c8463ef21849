-- The time that jobs assume by default.
SELECT TIMESTAMPTZ '2025-03-14 18:00:00+00' AS as_of
