-- The log-rank test within each glucose category, stratified by site.
-- uses: index_stays
WITH step AS (
    SELECT glucose_category_twa, count(*) AS leaving, sum(status) AS dying,
        sum(status * insulin) AS dying_treated, sum(count(*)) OVER onward AS exposed,
        sum(sum(insulin)) OVER onward / exposed AS share
    FROM index_stays GROUP BY glucose_category_twa, src_name, survival_time
    WINDOW onward AS (PARTITION BY glucose_category_twa, src_name ORDER BY survival_time DESC)
)
SELECT glucose_category_twa, sum(leaving)::BIGINT AS persons,
    sum(dying_treated)::BIGINT AS observed_deaths,
    sum(dying * share) AS expected_deaths,
    sum(if(exposed = 1, 0, dying * share * (1 - share) * (exposed - dying) / (exposed - 1)))
        AS logrank_variance,
    (observed_deaths - expected_deaths) ^ 2 / nullif(logrank_variance, 0) AS chi_square
FROM step
GROUP BY glucose_category_twa
