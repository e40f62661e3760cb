-- The chain table with each chain's number.
-- uses: chain_markers
SELECT chain_markers.*, chain_id FROM chain_markers JOIN chain_visits USING (global_chain_id)
