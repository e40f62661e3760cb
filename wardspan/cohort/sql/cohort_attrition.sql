-- Stays and patients left after each criterion; site 0 stands for all sites and is always there.
-- uses: chain_markers, first_day_glucose
WITH judged AS (
    SELECT person_id, src_name, 2025 - year_of_birth >= 18 AS adult,
        adult AND icu_level_care AS icu,
        icu AND twa_glucose IS NOT NULL AS glucose,
        icu AND twa_glucose BETWEEN 30 AND 1000 AS plausible
    FROM chain_markers LEFT JOIN person USING (person_id)
        LEFT JOIN first_day_glucose USING (global_chain_id)
    UNION ALL BY NAME SELECT NULL AS person_id
), stepped AS (
    SELECT person_id, src_name AS site, unnest([1, 2, 3, 4, 5]) AS step,
        unnest(['all', 'adult', 'icu', 'glucose', 'plausible']) AS criterion,
        unnest([person_id IS NOT NULL, adult, icu, glucose, plausible]) AS kept
    FROM judged
), counted AS (
    SELECT ifnull(site, 0) AS src_name, step, criterion,
        count(*) FILTER (kept) AS chains, count(DISTINCT person_id) FILTER (kept) AS persons
    FROM stepped GROUP BY step, criterion, ROLLUP (site)
    HAVING site IS NOT NULL OR grouping(site) = 1
)
SELECT *, lag(chains, 1, chains) OVER (PARTITION BY src_name ORDER BY step) - chains AS dropped
FROM counted
