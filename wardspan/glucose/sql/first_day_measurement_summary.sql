-- First-day holds of every measurement code.
-- uses: chain_measurements
WITH standing AS (
    SELECT global_chain_id, measurement_concept_id, measurement_datetime AS starts,
        least(chain_start + INTERVAL 24 HOUR, chain_end) AS day_end,
        max(if(isnan(value_as_number), NULL, value_as_number)) AS reading
    FROM chain_measurements WHERE starts < day_end AND measurement_concept_id IS NOT NULL
    GROUP BY ALL
), held AS (
    SELECT *, epoch_us(lead(starts, 1, day_end) OVER (
        PARTITION BY global_chain_id,
        measurement_concept_id ORDER BY starts)) - epoch_us(starts) AS duration
    FROM standing
    QUALIFY reading IS NOT NULL
)
SELECT global_chain_id, measurement_concept_id, count(*) AS n_holds,
    min(reading) AS min_value, max(reading) AS max_value,
    arg_min(reading, starts) AS earliest_value, arg_max(reading, starts) AS latest_value,
    weighted_avg(reading, duration) AS twa_value
FROM held
GROUP BY ALL
