-- Each history feature of the index stays, ranked by how much it could bias insulin's effect.
-- uses: index_stays, stay_history_features
WITH features AS (
    SELECT concept_id, place, count(*) AS persons, sum(insulin) AS treated, sum(status) AS deaths
    FROM index_stays JOIN stay_history_features USING (global_chain_id),
        range(1, 4) AS places(place)
    WHERE [n_ever, n_365_days, n_30_days][place] > 0
    GROUP BY concept_id, place
), scored AS (
    SELECT *,
        (deaths + 0.5) / (persons + 1) / ((all_deaths - deaths + 0.5) / (everyone - persons + 1))
            AS ratio,
        greatest(ratio, 1 / ratio) - 1 AS excess,
        abs(ln((treated / greatest(all_treated, 1) * excess + 1)
            / ((persons - treated) / greatest(everyone - all_treated, 1) * excess + 1))) AS bias
    FROM features, (
        SELECT count(*) AS everyone, sum(insulin) AS all_treated, sum(status) AS all_deaths
        FROM index_stays)
)
SELECT concept_id, ['n_ever', 'n_365_days', 'n_30_days'][place] AS lookback, persons, bias,
    row_number() OVER (ORDER BY round(bias, 9) DESC, concept_id, place) AS bias_rank,
    bias_rank <= 200 AS selected
FROM scored
