-- Each stay's length, counts, hourly rates and the two monitoring rules.
-- uses: monitoring_intensity
WITH timed AS (
    SELECT *, (epoch_us(chain_end) - epoch_us(chain_start)) / 3.6e9 AS hours
    FROM chain_visits JOIN monitoring_intensity USING (global_chain_id)
)
SELECT * RENAME (hours AS hospital_los_hours),
    if(hours > 0, num_measurements / hours, 0) AS meas_per_hour,
    if(hours > 0, distinct_minute_events / hours, 0) AS meas_min_events_per_hour,
    if(hours > 0, obs_distinct_minute_events / hours, 0) AS obs_min_events_per_hour,
    greatest(meas_min_events_per_hour, obs_min_events_per_hour) AS combined_min_events_per_hour,
    num_measurement_types >= 6 AND combined_min_events_per_hour >= 1 AS icu_by_monitoring,
    num_measurement_types >= 6 AND meas_per_hour >= 2 AS icu_by_raw_rate
FROM timed
