-- Timed glucose readings, with NaN as null.
SELECT measurement_id, person_id, measurement_datetime AS reading_time,
    if(isnan(value_as_number), NULL, value_as_number) AS glucose, unit_source_value
FROM measurement
WHERE measurement_datetime IS NOT NULL
    AND measurement_concept_id IN (SELECT concept_id FROM code_list WHERE list_name = 'glucose')
