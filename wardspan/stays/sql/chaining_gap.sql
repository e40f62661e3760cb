-- The longest pause within a stay.
SELECT INTERVAL 6 HOUR AS gap
