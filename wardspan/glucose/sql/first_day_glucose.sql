-- The time-weighted average, summed in decimals so that it meets the limits exactly.
-- uses: glucose_holds
SELECT global_chain_id,
    sum(glucose::DECIMAL(24, 9) * microseconds)::VARCHAR::DOUBLE / sum(microseconds) AS twa_glucose,
    min(hold_start) AS first_measurement,
    if(twa_glucose < 70, 'Hypoglycemic', if(twa_glucose > 180, 'Hyperglycemic', 'Normal'))
        AS glucose_category_twa
FROM (SELECT *, epoch_us(hold_end) - epoch_us(hold_start) AS microseconds FROM glucose_holds)
GROUP BY global_chain_id
