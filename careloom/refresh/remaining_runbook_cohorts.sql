-- The cohorts of the seven extracts without a standing one.
-- uses: patient_extract, contact_extract
WITH last_seen AS (
    FROM encounter
    WHERE voided = 0 AND is_clinical = 1
    QUALIFY row_number() OVER (
        PARTITION BY patient_id ORDER BY encounter_datetime DESC, encounter_id DESC
    ) = 1
)
SELECT 'art' AS cohort, PatientPK AS person_id FROM patient_extract
UNION SELECT 'adverse_events', PatientPK FROM patient_extract
UNION SELECT 'status', PatientPK FROM patient_extract
WHERE StatusAtCCC IN ('dead', 'ltfu', 'transfer_out')
UNION SELECT 'gbv', PatientPK FROM contact_extract
UNION SELECT 'allergies', person_id FROM obs JOIN encounter USING (encounter_id)
WHERE (concept_id IN (1120, 1129, 2085, 6011, 6042) OR concept_id BETWEEN 1122 AND 1126)
    AND encounter_type IN (1, 106) AND encounter_datetime >= '2021-04-01'
UNION SELECT 'mnch_patients', patient_id FROM last_seen
WHERE program_id IN (4, 29) AND date_created >= '2013-01-01' AND patient_id IN (
    SELECT patient_id FROM patient_program WHERE voided = 0 AND program_id IN (4, 29)
)
UNION SELECT 'mnch_art', patient_id FROM last_seen
WHERE program_id = 4 AND date_created < '2022-01-20'
