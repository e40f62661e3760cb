-- New diagnoses under every code by insulin arm, with Fisher's exact test and its adjustment.
-- uses: index_stays, chain_visits
WITH onsets AS (
    SELECT insulin, concept_id, min(day) AS onset
    FROM (
        SELECT person_id, insulin, condition_start_date - chain_start::DATE AS day,
            unnest([condition_concept_id, ancestor_concept_id]) AS concept_id
        FROM index_stays JOIN chain_visits USING (global_chain_id, person_id)
            JOIN condition_occurrence USING (person_id)
            LEFT JOIN concept_ancestor ON descendant_concept_id = condition_concept_id
        WHERE condition_concept_id != 0)
    WHERE concept_id IS NOT NULL
    GROUP BY person_id, insulin, concept_id
), counts AS (
    SELECT concept_id,
        (SELECT count(*) FROM index_stays WHERE insulin = 1)
            - count(*) FILTER (insulin = 1 AND onset < 2) AS n1,
        count(*) FILTER (insulin = 1 AND onset BETWEEN 2 AND 28) AS k1,
        (SELECT count(*) FROM index_stays WHERE insulin = 0)
            - count(*) FILTER (insulin = 0 AND onset < 2) AS n0,
        count(*) FILTER (insulin = 0 AND onset BETWEEN 2 AND 28) AS k0
    FROM onsets GROUP BY concept_id
), outcomes AS (
    SELECT *, exp(lgamma(n1 + 1) - lgamma(k + 1) - lgamma(n1 - k + 1)
        + lgamma(n0 + 1) - lgamma(m - k + 1) - lgamma(n0 - m + k + 1)
        - lgamma(n1 + n0 + 1) + lgamma(m + 1) + lgamma(n1 + n0 - m + 1)) AS chance
    FROM (
        SELECT *, k1 + k0 AS m, unnest(range(greatest(m - n0, 0), least(m, n1) + 1)) AS k
        FROM counts WHERE k1 + k0 > 0)
), tested AS (
    SELECT concept_id, n1, k1, n0, k0,
        least(2 * sum(chance) FILTER (k <= k1), 2 * sum(chance) FILTER (k >= k1), 1) AS p_value
    FROM outcomes GROUP BY concept_id, n1, k1, n0, k0
), scaled AS (
    SELECT *, p_value * count(*) OVER () / count(*) OVER (ORDER BY p_value) AS bound FROM tested
)
SELECT concept_id, n1 AS at_risk_treated, k1 AS cases_treated, n0 AS at_risk_untreated,
    k0 AS cases_untreated, k1 / nullif(n1, 0) / (nullif(k0, 0) / n0) AS risk_ratio, p_value,
    min(bound) OVER (ORDER BY p_value DESC) AS q_value
FROM scaled
