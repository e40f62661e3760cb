-- The highest reading of each patient and time.
-- uses: glucose_readings
SELECT person_id, reading_time, max(glucose) AS glucose FROM glucose_readings GROUP BY ALL
