-- The patients and stays of the shared cohort that look alike from outside.
-- uses: deidentified_cohort
SELECT age, coalesce(sex, 'Unknown') AS sex, site_pseudonym,
    floor(hospital_los_hours / 24)::INT AS los_days, count(DISTINCT person_pseudonym) AS patients,
    count(DISTINCT stay_pseudonym) AS stays, 1 / patients AS risk, patients < 5 AS too_few
FROM deidentified_cohort
GROUP BY 1, 2, 3, 4
