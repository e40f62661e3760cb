-- Runs of a stay's consecutive days that count as intensive care, each day judged as a stay.
-- uses: day_blocks
-- variant judged_blocks: chain_markers with chain_visits = FROM day_blocks
WITH intensive AS (
    SELECT *, split_part(global_chain_id, '/', 1) AS stay,
        chain_start - to_days((row_number() OVER (PARTITION BY stay ORDER BY chain_start))::INT)
            AS run
    FROM judged_blocks WHERE icu_level_care
)
SELECT stay AS global_chain_id,
    (row_number() OVER (PARTITION BY stay ORDER BY run))::INT AS period_number,
    min(chain_start) AS period_start, max(chain_end) AS period_end,
    sum(hospital_los_hours) AS icu_hours,
    count(*) FILTER (icu_by_procedure) AS procedure_blocks,
    count(*) FILTER (icu_by_drug) AS drug_blocks,
    count(*) FILTER (icu_by_monitoring) AS monitoring_blocks
FROM intensive
GROUP BY stay, run
