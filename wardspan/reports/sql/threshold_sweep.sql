-- Every stay tried under every combination of thresholds.
-- uses: chain_markers
WITH tried AS (
    SELECT rate_min::DOUBLE AS rate_min, rate_raw::DOUBLE AS rate_raw, min_types,
        has_procedure OR has_drugs AS treated,
        num_measurement_types >= min_types
            AND (combined_min_events_per_hour >= rate_min OR meas_per_hour >= rate_raw) AS watched
    FROM (FROM unnest([0.25, 0.5, 1, 2]) AS a(rate_min), unnest([1, 2, 4]) AS b(rate_raw),
        unnest([4, 6, 8, 12]) AS c(min_types))
    LEFT JOIN chain_markers ON true
)
SELECT rate_min, rate_raw, min_types,
    count(*) FILTER (watched) AS n_watched, count(*) FILTER (watched OR treated) AS n_icu,
    avg(watched::INT) FILTER (treated) AS sensitivity,
    avg((NOT watched)::INT) FILTER (NOT treated) AS specificity
FROM tried
GROUP BY ALL
