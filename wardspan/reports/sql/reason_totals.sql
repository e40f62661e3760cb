-- Stays flagged for each reason.
-- uses: chain_markers
SELECT count(*) FILTER (icu_by_procedure) AS by_proc, count(*) FILTER (icu_by_drug) AS by_drug,
    count(*) FILTER (icu_by_monitoring) AS by_monitor, count(*) FILTER (icu_level_care) AS any_icu
FROM chain_markers
