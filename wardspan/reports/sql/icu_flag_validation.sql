-- The ICU flag against each chain's latest review, weighted up to all of a site's chains.
-- uses: chain_markers, visits_with_chain
WITH decisions AS (
    SELECT global_chain_id, lower(trim(icu_verdict, ' ')) AS verdict
    FROM chart_review JOIN visits_with_chain USING (visit_occurrence_id)
    WHERE verdict IN ('yes', 'no')
    QUALIFY row_number() OVER (
        PARTITION BY global_chain_id
        ORDER BY review_datetime DESC NULLS LAST, chart_review_id DESC) = 1
), strata AS (
    SELECT src_name, flagged, count(global_chain_id) AS chains, count(verdict) AS reviewed,
        if(chains = 0, 0, chains / nullif(reviewed, 0)) AS weight,
        weight * count(*) FILTER (verdict = 'yes') AS said_yes,
        weight * count(*) FILTER (verdict = 'no') AS said_no
    FROM (SELECT DISTINCT src_name, unnest([true, false]) AS flagged FROM chain_markers)
        LEFT JOIN (SELECT *, icu_level_care AS flagged FROM chain_markers) USING (src_name, flagged)
        LEFT JOIN decisions USING (global_chain_id)
    GROUP BY src_name, flagged
)
SELECT src_name, icu.chains + ward.chains AS chains, icu.reviewed + ward.reviewed AS reviewed,
    icu.said_yes AS tp, icu.said_no AS fp, ward.said_yes AS fn, ward.said_no AS tn,
    tp / nullif(tp + fn, 0) AS sensitivity, tn / nullif(tn + fp, 0) AS specificity,
    tp / nullif(tp + fp, 0) AS ppv, tn / nullif(tn + fn, 0) AS npv
FROM strata AS icu JOIN strata AS ward USING (src_name)
WHERE icu.flagged AND NOT ward.flagged
