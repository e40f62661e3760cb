-- The share of each glucose category discharged alive, or dead in hospital, by each day.
-- uses: index_stays
WITH ended AS (
    SELECT glucose_category_twa, coalesce(first_death <= chain_end, false) AS died,
        (epoch_us(least(first_death, chain_end)) - epoch_us(first_measurement)) / 8.64e10 AS days
    FROM index_stays
        JOIN (SELECT DISTINCT global_chain_id, first_measurement, chain_end FROM icu_cohort)
            USING (global_chain_id)
        LEFT JOIN (SELECT person_id, min(death_date) AS first_death FROM death GROUP BY ALL)
            USING (person_id)
)
SELECT glucose_category_twa, range::INT AS follow_up_day, count(*) AS persons,
    count(*) FILTER (days > range) AS in_hospital,
    count(*) FILTER (days <= range AND NOT died) AS discharges,
    count(*) FILTER (days <= range AND died) AS deaths,
    discharges / persons AS discharge_incidence, deaths / persons AS death_incidence
FROM ended, range(29)
GROUP BY glucose_category_twa, range
