-- Low readings within six hours after a dose.
-- uses: insulin_doses, glucose_readings
SELECT DISTINCT drug_exposure_id, measurement_id, person_id, dose_time, reading_time, glucose
FROM insulin_doses JOIN glucose_readings USING (person_id)
WHERE glucose < 70 AND reading_time > dose_time AND reading_time <= dose_time + INTERVAL 6 HOUR
