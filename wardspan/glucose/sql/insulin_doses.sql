-- Timed insulin doses.
SELECT drug_exposure_id, person_id, drug_exposure_start_datetime AS dose_time
FROM drug_exposure
WHERE drug_exposure_start_datetime IS NOT NULL
    AND drug_concept_id IN (SELECT concept_id FROM code_list WHERE list_name = 'insulin')
