-- The final cohort compared with what it becomes under each correction alone.
-- uses: icu_cohort
-- variant unsplit: icu_cohort with flaws_corrected = SELECT ['split_stays'] AS corrected
-- variant once: icu_cohort with flaws_corrected = SELECT ['measurement_counts'] AS corrected
-- variant zeroed: icu_cohort with flaws_corrected = SELECT ['early_deaths'] AS corrected
WITH names AS (
    SELECT unnest(['split_stays', 'measurement_counts', 'early_deaths']) AS correction
), sides AS (
    SELECT correction, false AS is_after, icu_cohort.* FROM names, icu_cohort
    UNION ALL SELECT 'split_stays', true, * FROM unsplit
    UNION ALL SELECT 'measurement_counts', true, * FROM once
    UNION ALL SELECT 'early_deaths', true, * FROM zeroed
), things AS (
    SELECT correction, true AS stay, bool_or(NOT is_after) AS was, bool_or(is_after) AS is_now,
        min(survival_time) FILTER (is_after) != min(survival_time) FILTER (NOT is_after) AS changed
    FROM sides GROUP BY correction, person_id, src_name, chain_start
    UNION ALL
    SELECT correction, false, bool_or(NOT is_after), bool_or(is_after), false
    FROM sides WHERE status = 1 GROUP BY correction, person_id
)
SELECT correction,
    count(*) FILTER (stay AND was) AS stays_before,
    count(*) FILTER (stay AND is_now) AS stays_after,
    count(*) FILTER (stay AND NOT was) AS stays_added,
    count(*) FILTER (stay AND NOT is_now) AS stays_removed,
    count(*) FILTER (NOT stay AND was) AS deaths_before,
    count(*) FILTER (NOT stay AND is_now) AS deaths_after,
    count(*) FILTER (NOT stay AND NOT was) AS deaths_added,
    count(*) FILTER (NOT stay AND NOT is_now) AS deaths_removed,
    count(*) FILTER (changed) AS survival_changed
FROM names LEFT JOIN things USING (correction)
GROUP BY correction
