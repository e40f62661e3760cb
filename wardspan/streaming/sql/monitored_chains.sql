-- The monitoring columns of the stays that have any event.
-- uses: monitoring_rates
SELECT global_chain_id, COLUMNS('^num_|minute_events$'), combined_min_events_per_hour,
    icu_by_monitoring
FROM monitoring_rates WHERE num_measurements + num_observations > 0
