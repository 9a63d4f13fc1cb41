-- Each person's smallest live identifier of each kind.
SELECT
    patient_id AS person_id,
    replace(min(if(identifier_type = 28, identifier, NULL)), '-', '') AS clinic_number,
    min(if(identifier_type = 38, identifier, NULL)) AS infant_number,
    min(if(identifier_type = 8, identifier, NULL)) AS network_number,
    coalesce(network_number, min(if(identifier_type = 3, identifier, NULL))) AS mnch_number
FROM patient_identifier
WHERE voided = 0
GROUP BY patient_id
