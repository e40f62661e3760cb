-- Each chain's readings that aren't low, whether an episode follows, and what came before.
-- uses: chain_visits, standing_glucose, hypoglycemia_episodes, insulin_doses
SELECT global_chain_id, reading_time, glucose,
    EXISTS (
        FROM hypoglycemia_episodes AS episode
        WHERE episode.global_chain_id = chain.global_chain_id AND episode_start > reading_time
            AND episode_start <= reading_time + INTERVAL 6 HOUR) AS low_follows,
    ((person_id % 5 + 5) % 5)::INT AS fold,
    EXISTS (
        FROM hypoglycemia_episodes AS episode
        WHERE episode.global_chain_id = chain.global_chain_id AND episode_start < reading_time
    ) AS low_in_stay,
    EXISTS (
        FROM insulin_doses AS dose
        WHERE dose.person_id = chain.person_id AND dose_time BETWEEN chain_start AND reading_time
    ) AS dosed_in_stay
FROM chain_visits AS chain JOIN standing_glucose USING (person_id)
WHERE glucose >= 70 AND reading_time >= chain_start AND reading_time < chain_end
