-- Each ICU stay with the patient's next admission within 30 days.
-- uses: chain_markers
SELECT stay.global_chain_id, later.global_chain_id AS next_chain,
    (epoch_us(later.chain_start) - epoch_us(stay.chain_end)) / 3.6e9 AS gap_hours,
    later.src_name <> stay.src_name AS other_site, later.icu_level_care AS next_is_icu
FROM chain_markers AS stay LEFT JOIN chain_markers AS later
    ON later.person_id = stay.person_id AND later.chain_start > stay.chain_start
    AND later.chain_start BETWEEN stay.chain_end AND stay.chain_end + INTERVAL 30 DAY
WHERE stay.icu_level_care
QUALIFY row_number() OVER (PARTITION BY stay.global_chain_id ORDER BY later.chain_start,
    later.src_name) = 1
