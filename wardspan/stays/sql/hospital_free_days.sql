-- Days in and out of hospital in the 28 from an ICU admission; each stay adds what no earlier one
-- covers.
-- uses: chain_markers
WITH followed AS (
    SELECT global_chain_id, person_id, chain_start AS admitted,
        chain_start + INTERVAL 28 DAY AS horizon
    FROM chain_markers WHERE icu_level_care
), swept AS (
    SELECT followed.*, greatest(chain_start, admitted) AS starts, least(chain_end, horizon) AS ends,
        max(least(chain_end, horizon)) OVER (
            PARTITION BY followed.global_chain_id ORDER BY chain_start
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS covered_to
    FROM followed JOIN chain_markers USING (person_id)
)
SELECT global_chain_id,
    sum(greatest(epoch_us(ends) - epoch_us(greatest(starts, covered_to)), 0)) / 8.64e10
        AS hospital_days,
    coalesce(first_death <= horizon, false) AS died,
    (greatest(epoch_us(least(first_death, horizon)) - epoch_us(admitted), 0) - sum(greatest(
        epoch_us(least(ends, first_death)) - epoch_us(greatest(starts, covered_to)), 0))) / 8.64e10
        AS days_alive_and_out,
    if(died, 0, 28 - hospital_days) AS hospital_free_days
FROM swept LEFT JOIN (SELECT person_id, min(death_date) AS first_death FROM death GROUP BY ALL)
    USING (person_id)
GROUP BY global_chain_id, first_death, admitted, horizon
