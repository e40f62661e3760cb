-- The number, length and ICU count of each site's stays.
-- uses: chain_markers
SELECT (SELECT epoch(gap) / 60 FROM chaining_gap)::INT AS gap_minutes, src_name, count(*) AS chains,
    count(*) FILTER (n_visits > 1) AS multi_visit_chains,
    count(*) FILTER (icu_level_care) AS icu_chains,
    median(hospital_los_hours) AS median_los_hours
FROM chain_markers NATURAL JOIN chain_visits
GROUP BY src_name
