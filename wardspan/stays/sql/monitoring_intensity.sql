-- What was charted in each stay.
-- uses: chain_measurements
WITH charted AS (
    SELECT global_chain_id, charted_minute AS measured_in, measurement_concept_id
    FROM chain_measurements
    UNION ALL BY NAME
    SELECT global_chain_id, time_bucket(INTERVAL 1 MINUTE, observation_datetime) AS observed_in
    FROM chain_visits JOIN observation USING (person_id)
    WHERE chain_start <= observation_datetime AND observation_datetime < chain_end
)
SELECT global_chain_id,
    count(measured_in) * if((SELECT 'measurement_counts' IN corrected FROM flaws_corrected),
        1, n_visits) AS num_measurements,
    count(DISTINCT measurement_concept_id) AS num_measurement_types,
    count(DISTINCT measured_in) AS distinct_minute_events,
    count(observed_in) AS num_observations,
    count(DISTINCT observed_in) AS obs_distinct_minute_events
FROM chain_visits LEFT JOIN charted USING (global_chain_id)
GROUP BY global_chain_id, n_visits
