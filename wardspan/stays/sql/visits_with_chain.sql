-- Each eligible visit with its stay.
-- uses: chain_visits
SELECT visit_occurrence_id, person_id, src_name, prev_end, opener::INT AS chain_break,
    global_chain_id, chain_start, chain_end
FROM numbered_visits JOIN chain_visits USING (person_id, src_name, chain_id)
