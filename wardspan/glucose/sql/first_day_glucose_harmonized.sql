-- The unit-blind average beside that of cleaned readings.
-- uses: first_day_glucose, cleaned_glucose
-- variant harmonized: first_day_glucose with glucose_readings = SELECT *, cleaned AS glucose FROM cleaned_glucose
SELECT global_chain_id, plain.twa_glucose, harmonized.twa_glucose AS twa_harmonized,
    harmonized.glucose_category_twa AS category_harmonized
FROM first_day_glucose AS plain LEFT JOIN harmonized USING (global_chain_id)
