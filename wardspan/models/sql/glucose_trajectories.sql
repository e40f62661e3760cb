-- Mean glucose in the four quarters of the first day, for stays with plausible values in all.
-- uses: glucose_holds
WITH piece AS (
    SELECT global_chain_id, glucose, 'mean_' || (quarter + 1) AS name,
        epoch_us(least(hold_end, chain_start + to_hours(6 * quarter + 6)))
            - epoch_us(greatest(hold_start, chain_start + to_hours(6 * quarter))) AS duration
    FROM (SELECT *, unnest(range(4)) AS quarter
        FROM glucose_holds JOIN chain_visits USING (global_chain_id))
    WHERE duration > 0
    WINDOW stay AS (PARTITION BY global_chain_id)
    QUALIFY bool_and(glucose BETWEEN 30 AND 1000) OVER stay
        AND count(DISTINCT quarter) OVER stay = 4
)
SELECT * FROM (SELECT global_chain_id, name, weighted_avg(glucose, duration) AS mean FROM piece
    GROUP BY ALL)
PIVOT (max(mean) FOR name IN (mean_1, mean_2, mean_3, mean_4))
