-- Midnight headcounts and ICU admissions.
-- uses: chain_markers
WITH stay_day AS (
    SELECT *, unnest(generate_series(
        chain_start::DATE::TIMESTAMP, greatest(chain_start, chain_end), INTERVAL 1 DAY)) AS midnight
    FROM chain_markers
), flagged AS (
    SELECT *, chain_start <= midnight AND midnight < chain_end AS present FROM stay_day
)
SELECT src_name, midnight::DATE AS census_date,
    count(DISTINCT person_id) FILTER (present) AS patients,
    count(DISTINCT person_id) FILTER (present AND icu_level_care) AS icu_patients,
    count(*) FILTER (icu_level_care AND chain_start::DATE = midnight) AS icu_admissions
FROM flagged
GROUP BY ALL
HAVING patients + icu_admissions > 0
