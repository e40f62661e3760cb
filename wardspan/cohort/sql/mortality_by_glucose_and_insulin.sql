-- Mortality by glucose category and insulin band, with margins.
-- uses: index_stays
SELECT ifnull(category, 'All') AS glucose_category_twa, ifnull(band, 'All') AS insulin_adm_cat_24h,
    count(*) AS persons, sum(status)::BIGINT AS deaths, deaths / persons AS mortality,
    sum(survival_time) AS person_days,
    1000 * deaths / nullif(person_days, 0) AS deaths_per_1000_days
FROM (SELECT glucose_category_twa AS category, insulin_adm_cat_24h AS band, status, survival_time
    FROM index_stays)
GROUP BY CUBE (category, band)
HAVING persons > 0
