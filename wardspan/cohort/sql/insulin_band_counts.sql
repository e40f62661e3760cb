-- The final cohort's rows per insulin band.
-- uses: icu_cohort
SELECT (row_number() OVER (ORDER BY min(insulin_count)))::INT AS position,
    insulin_adm_cat_24h, count(*) AS chains
FROM icu_cohort
GROUP BY insulin_adm_cat_24h
