-- The final cohort with HMAC pseudonyms under the example key, shifted dates and capped ages.
-- uses: icu_cohort
WITH pads AS (
    SELECT unhex(string_agg(printf('%02x', xor(code, 54)), '' ORDER BY place)) AS inner_pad,
        unhex(string_agg(printf('%02x', xor(code, 92)), '' ORDER BY place)) AS outer_pad
    FROM (SELECT range AS place, ascii(substr('example-key', range, 1)) AS code FROM range(1, 65))
), keyed AS (
    SELECT icu_cohort.*, [
        sha256(outer_pad || unhex(sha256(inner_pad || encode(message)))) FOR message IN [
            'person:' || person_id, 'site:' || src_name, 'stay:' || global_chain_id,
            'shift:' || person_id]] AS digests,
        to_days((('0x' || digests[4][:8])::BIGINT % 365 + 1)::INT) AS shift
    FROM icu_cohort, pads
)
SELECT digests[1] AS person_pseudonym, digests[2] AS site_pseudonym, digests[3] AS stay_pseudonym,
    * EXCLUDE (person_id, src_name, global_chain_id, chain_id, digests, shift) REPLACE (
        chain_start - shift AS chain_start, chain_end - shift AS chain_end,
        first_measurement - shift AS first_measurement, least(age, 90) AS age)
FROM keyed
