-- Twenty stays per site and ICU flag, by salted digest.
-- uses: chain_markers
SELECT global_chain_id, src_name, icu_level_care,
    (row_number() OVER (stratum ORDER BY sha256('review:' || global_chain_id)))::INT AS draw,
    count(*) OVER stratum AS stratum_chains,
    stratum_chains / least(stratum_chains, 20) AS sampling_weight
FROM chain_markers
WINDOW stratum AS (PARTITION BY src_name, icu_level_care)
QUALIFY draw <= 20
