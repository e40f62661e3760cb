-- Every pair of a stay and a measurement that falls in it.
-- uses: chain_visits
SELECT *, time_bucket(INTERVAL 1 MINUTE, measurement_datetime) AS charted_minute
FROM chain_visits JOIN measurement USING (person_id)
WHERE chain_start <= measurement_datetime AND measurement_datetime < chain_end
