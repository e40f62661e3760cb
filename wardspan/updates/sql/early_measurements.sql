-- The measurements loaded before the late delivery.
SELECT * FROM measurement WHERE load_date IS NULL OR load_date < DATE '2024-07-01'
