-- The final cohort without the protocol's three flaws.
-- variant corrected_cohort: icu_cohort with flaws_corrected = SELECT ['split_stays', 'measurement_counts', 'early_deaths'] AS corrected
SELECT * FROM corrected_cohort
