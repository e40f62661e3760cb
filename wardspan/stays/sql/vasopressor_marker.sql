-- Whether each stay overlaps an intravenous vasopressor.
-- uses: chain_vasopressors
SELECT global_chain_id,
    global_chain_id IN (SELECT global_chain_id FROM chain_vasopressors) AS has_drugs
FROM chain_visits
