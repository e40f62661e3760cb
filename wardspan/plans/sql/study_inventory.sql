-- The size of each of the study's five outputs.
-- uses: icu_cohort, site_summary, site_thresholds, site_histogram
SELECT 'icu_chains_chainlevel' AS output_name, count(*) AS n_rows, 21 AS n_columns,
    count(*) AS n_chains
FROM chain_markers
UNION ALL SELECT 'icu_by_site_summary', count(*), 10, ifnull(sum(chains), 0)::BIGINT
FROM site_summary
UNION ALL SELECT 'icu_site_thresholds', count(*), 5, ifnull(sum(n), 0)::BIGINT FROM site_thresholds
UNION ALL SELECT 'combined_events_hist_by_site', count(*), 5, ifnull(sum(chains), 0)::BIGINT
FROM site_histogram
UNION ALL SELECT 'cohort_merged_icu', count(*), 47, count(DISTINCT global_chain_id) FROM icu_cohort
