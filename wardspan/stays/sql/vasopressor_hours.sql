-- Exposures clipped to their stay; each adds the time that no earlier one covers.
-- uses: chain_vasopressors
WITH clipped AS (
    SELECT global_chain_id, chain_start,
        greatest(drug_start, chain_start) AS starts, least(drug_end, chain_end) AS ends
    FROM chain_vasopressors
), swept AS (
    SELECT *, max(ends) FILTER (starts < ends) OVER (
        PARTITION BY global_chain_id ORDER BY starts, ends
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS covered_to
    FROM clipped
)
SELECT global_chain_id, count(*) AS n_exposures,
    (epoch_us(min(starts)) - epoch_us(chain_start)) / 3.6e9 AS hours_to_first,
    count(*) FILTER (starts < ends AND coalesce(starts > covered_to, true)) AS n_courses,
    sum(greatest(epoch_us(ends) - epoch_us(greatest(starts, covered_to)), 0)) / 3.6e9
        AS covered_hours
FROM swept
GROUP BY global_chain_id, chain_start
