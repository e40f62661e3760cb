-- Each dose with the nearest readings on either side.
-- uses: insulin_doses, standing_glucose
SELECT drug_exposure_id, dose.person_id, dose_time,
    max(reading_time) FILTER (reading_time <= dose_time) AS before_time,
    arg_max(glucose, reading_time) FILTER (reading_time <= dose_time) AS before_glucose,
    min(reading_time) FILTER (reading_time > dose_time) AS after_time,
    arg_min(glucose, reading_time) FILTER (reading_time > dose_time) AS after_glucose
FROM insulin_doses AS dose LEFT JOIN standing_glucose AS reading
    ON reading.person_id = dose.person_id AND glucose IS NOT NULL
    AND reading_time BETWEEN dose_time - INTERVAL 6 HOUR AND dose_time + INTERVAL 6 HOUR
GROUP BY ALL
