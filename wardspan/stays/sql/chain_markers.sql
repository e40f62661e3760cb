-- The chain table.
-- uses: monitoring_rates, procedure_marker, vasopressor_marker
SELECT person_id, src_name, global_chain_id, chain_start, chain_end, hospital_los_hours,
    has_procedure, has_drugs, COLUMNS('^num_|minute_events$|per_hour$'),
    has_procedure AS icu_by_procedure, has_drugs AS icu_by_drug, icu_by_monitoring,
    has_procedure OR has_drugs OR icu_by_monitoring OR icu_by_raw_rate AS icu_level_care
FROM monitoring_rates NATURAL JOIN procedure_marker NATURAL JOIN vasopressor_marker
