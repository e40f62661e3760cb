-- Glucose values per site and written unit.
-- uses: chain_visits
WITH placed AS (
    SELECT DISTINCT row_id, src_name, glucose,
        coalesce(nullif(lower(trim(unit_source_value, ' ')), ''), '(none)') AS unit
    FROM (
        SELECT *, value_as_number AS glucose, row_number() OVER () AS row_id FROM measurement
        WHERE NOT isnan(value_as_number) AND measurement_concept_id IN (
            SELECT concept_id FROM code_list WHERE list_name = 'glucose')
    ) AS reading LEFT JOIN chain_visits AS stay ON stay.person_id = reading.person_id
        AND measurement_datetime >= chain_start AND measurement_datetime < chain_end
)
SELECT src_name, unit, count(*) AS n_readings,
    count(*) FILTER (glucose NOT BETWEEN 30 AND 1000) AS n_implausible,
    count(*) FILTER (glucose * if(unit = 'mmol/l', 18, 1) NOT BETWEEN 30 AND 1000)
        AS n_implausible_converted,
    median(glucose) AS median_glucose
FROM placed
GROUP BY src_name, unit
