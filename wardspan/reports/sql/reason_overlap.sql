-- Each site's stays per combination of reasons.
-- uses: chain_markers
SELECT src_name, icu_by_procedure, icu_by_drug, icu_by_monitoring, icu_by_raw_rate,
    count(*) AS chains,
    chains / sum(chains) OVER (PARTITION BY src_name) AS site_share
FROM chain_markers JOIN (SELECT global_chain_id, icu_by_raw_rate FROM monitoring_rates)
    USING (global_chain_id)
GROUP BY src_name, icu_by_procedure, icu_by_drug, icu_by_monitoring, icu_by_raw_rate
