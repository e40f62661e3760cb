-- Kaplan-Meier estimates for each day of follow-up.
-- uses: index_stays
WITH step AS (
    SELECT glucose_category_twa, insulin, survival_time, count(*) AS leaving, sum(status) AS dying,
        sum(count(*)) OVER (PARTITION BY glucose_category_twa, insulin ORDER BY survival_time DESC)
            AS exposed
    FROM index_stays GROUP BY glucose_category_twa, insulin, survival_time
), daily AS (
    SELECT *, if(survival_time <= follow_up_day, dying, 0) AS died
    FROM (SELECT *, unnest(range(29))::INT AS follow_up_day FROM step)
)
SELECT glucose_category_twa, insulin, follow_up_day,
    sum(if(survival_time >= follow_up_day, leaving, 0))::BIGINT AS at_risk,
    sum(died)::BIGINT AS deaths, product(1 - died / exposed) AS survival,
    nullif(survival, 0) * sqrt(sum(died / nullif(exposed * (exposed - died), 0))) AS std_error
FROM daily
GROUP BY glucose_category_twa, insulin, follow_up_day
