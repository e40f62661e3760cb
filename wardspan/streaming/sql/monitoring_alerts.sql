-- Day-long windows, starting every six hours, that meet the monitoring rule.
SELECT person_id, window_start,
    count(DISTINCT time_bucket(INTERVAL 1 MINUTE, measurement_datetime)) AS distinct_minutes,
    count(DISTINCT measurement_concept_id) AS measurement_types
FROM (
    SELECT *, time_bucket(INTERVAL 6 HOUR, measurement_datetime) - to_hours(unnest([0, 6, 12, 18]))
        AS window_start
    FROM measurement WHERE measurement_datetime IS NOT NULL
)
GROUP BY ALL
HAVING distinct_minutes >= 24 AND measurement_types >= 6
