-- The ten earliest ICU stays.
-- uses: chain_markers
SELECT (row_number() OVER (ORDER BY chain_start, global_chain_id))::INT AS position,
    * EXCLUDE (distinct_minute_events, num_observations, obs_distinct_minute_events)
FROM chain_markers
WHERE icu_level_care
QUALIFY position <= 10
