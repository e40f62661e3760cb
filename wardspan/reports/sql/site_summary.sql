-- Each site's stays and flags; percentages go to the even tenth at a half.
-- uses: chain_markers
WITH counted AS (
    SELECT src_name, count(*) AS chains,
        count(*) FILTER (has_procedure) AS n_proc, count(*) FILTER (has_drugs) AS n_drug,
        count(*) FILTER (icu_level_care) AS n_icu, count(*) FILTER (icu_by_monitoring) AS n_monitor
    FROM chain_markers GROUP BY src_name
)
SELECT *, round_even(1000 * COLUMNS('^n_(.*)') / chains, 0) / 10 AS 'pct_\1' FROM counted
