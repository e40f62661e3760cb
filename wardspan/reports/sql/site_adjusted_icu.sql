-- Stays judged by their site's own 75th percentile.
-- uses: site_thresholds, chain_markers
SELECT global_chain_id, src_name, p75_comb AS site_threshold,
    num_measurement_types >= 6 AND combined_min_events_per_hour >= p75_comb * (1 - 1e-9)
        AS site_monitoring,
    icu_level_care,
    has_procedure OR has_drugs OR site_monitoring OR num_measurement_types >= 6
        AND meas_per_hour >= 2
        AS icu_site_adjusted
FROM chain_markers JOIN site_thresholds USING (src_name)
