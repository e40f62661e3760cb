-- Readings in mg/dL, with implausible ones as null.
-- uses: glucose_readings
SELECT person_id, reading_time,
    glucose * if(lower(trim(unit_source_value, ' ')) = 'mmol/l', 18, 1) AS converted,
    if(converted BETWEEN 30 AND 1000, converted, NULL) AS cleaned
FROM glucose_readings
