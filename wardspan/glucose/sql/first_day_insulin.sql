-- Doses in the 24 hours from admission.
-- uses: chain_visits, insulin_doses
SELECT global_chain_id, count(dose_time)::INT AS insulin_count,
    ['0', '1-2', '3-5', '6-10', '>10'][
        1 + (insulin_count > 0)::INT + (insulin_count > 2)::INT
        + (insulin_count > 5)::INT + (insulin_count > 10)::INT] AS insulin_adm_cat_24h,
    least(insulin_count, 1)::VARCHAR AS insulin_bin
FROM chain_visits AS stay LEFT JOIN insulin_doses AS dose
    ON dose.person_id = stay.person_id
    AND dose_time >= chain_start AND dose_time < chain_start + INTERVAL 24 HOUR
GROUP BY global_chain_id
