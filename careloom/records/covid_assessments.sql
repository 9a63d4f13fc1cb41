-- The live COVID assessments since the form came into use.
SELECT patient_id AS person_id, encounter_id, encounter_datetime, location_id
FROM encounter
WHERE voided = 0 AND encounter_type = 208 AND encounter_datetime >= '2022-04-01'
