-- The stays whose counts differ with and without the late delivery.
-- uses: chain_markers, early_measurements
-- variant early: chain_markers with measurement = SELECT * FROM early_measurements
SELECT global_chain_id,
    early.num_measurements AS measurements_before, whole.num_measurements AS measurements_after,
    early.num_measurement_types AS types_before, whole.num_measurement_types AS types_after,
    early.distinct_minute_events AS minutes_before, whole.distinct_minute_events AS minutes_after,
    early.icu_level_care AS icu_before, whole.icu_level_care AS icu_after
FROM early JOIN chain_markers AS whole USING (global_chain_id)
WHERE measurements_before <> measurements_after
