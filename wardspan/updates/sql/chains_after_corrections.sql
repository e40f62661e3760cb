-- The chain table built afresh from corrected visits, compared with the first.
-- uses: chain_markers, corrected_visits
-- variant rebuilt: chain_markers with visit_occurrence = SELECT * FROM corrected_visits
SELECT rebuilt.*, CASE
    WHEN earlier.global_chain_id IS NULL THEN 'new' WHEN earlier = rebuilt
        THEN 'same' ELSE 'changed'
END AS row_state
FROM rebuilt LEFT JOIN chain_markers AS earlier ON earlier.global_chain_id = rebuilt.global_chain_id
