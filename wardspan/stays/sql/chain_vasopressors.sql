-- Every pair of a stay and an intravenous vasopressor that overlaps it.
-- uses: chain_visits, vasopressor_concept_set
SELECT global_chain_id, chain_start, chain_end,
    ifnull(drug_exposure_start_datetime, drug_exposure_start_date) AS drug_start,
    coalesce(drug_exposure_end_datetime, drug_exposure_end_date, drug_start) AS drug_end
FROM chain_visits JOIN drug_exposure USING (person_id)
    JOIN concept AS route ON route.concept_id = route_concept_id
WHERE drug_concept_id IN (FROM vasopressor_concept_set)
    AND route.domain_id = 'Route' AND contains(lower(route.concept_name), 'intraven')
    AND drug_start < chain_end AND drug_end >= chain_start
