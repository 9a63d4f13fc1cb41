-- Every value of every care extract, held against the warehouse's constraints.
-- uses: patient_extract, visit_extract, art_extract, status_extract, pharmacy_extract
-- uses: lab_extract, baseline_extract, ipt_extract, covid_extract, defaulter_tracing_extract
-- uses: depression_extract, adherence_extract, gbv_extract, alcohol_extract
-- uses: allergy_chronic_extract, contact_extract, ovc_extract, adverse_event_extract
WITH stored (extract_name, PatientPK, content) AS (
    SELECT 'patient_extract', PatientPK, to_json(t) FROM patient_extract t
    UNION ALL SELECT 'visit_extract', PatientPK, to_json(t) FROM visit_extract t
    UNION ALL SELECT 'art_extract', PatientPK, to_json(t) FROM art_extract t
    UNION ALL SELECT 'status_extract', PatientPK, to_json(t) FROM status_extract t
    UNION ALL SELECT 'pharmacy_extract', PatientPK, to_json(t) FROM pharmacy_extract t
    UNION ALL SELECT 'lab_extract', PatientPK, to_json(t) FROM lab_extract t
    UNION ALL SELECT 'baseline_extract', PatientPK, to_json(t) FROM baseline_extract t
    UNION ALL SELECT 'ipt_extract', PatientPK, to_json(t) FROM ipt_extract t
    UNION ALL SELECT 'covid_extract', PatientPK, to_json(t) FROM covid_extract t
    UNION ALL SELECT 'defaulter_tracing_extract', PatientPK, to_json(t)
    FROM defaulter_tracing_extract t
    UNION ALL SELECT 'depression_extract', PatientPK, to_json(t) FROM depression_extract t
    UNION ALL SELECT 'adherence_extract', PatientPK, to_json(t) FROM adherence_extract t
    UNION ALL SELECT 'gbv_extract', PatientPK, to_json(t) FROM gbv_extract t
    UNION ALL SELECT 'alcohol_extract', PatientPK, to_json(t) FROM alcohol_extract t
    UNION ALL SELECT 'allergy_chronic_extract', PatientPK, to_json(t) FROM allergy_chronic_extract t
    UNION ALL SELECT 'contact_extract', PatientPK, to_json(t) FROM contact_extract t
    UNION ALL SELECT 'ovc_extract', PatientPK, to_json(t) FROM ovc_extract t
    UNION ALL SELECT 'adverse_event_extract', PatientPK, to_json(t) FROM adverse_event_extract t
),
cells AS (
    SELECT
        extract_name,
        replace(extract_name, '_extract', '') AS short,
        PatientPK,
        unnest(json_keys(content)) AS column_name,
        length(unnest(json_extract_string(content, '$.*')))::INT AS size
    FROM stored
)
SELECT
    extract_name,
    PatientPK,
    column_name,
    if(size IS NULL, 'missing', 'too_long') AS problem,
    count(*) AS row_count,
    max(size) AS max_length
FROM cells
WHERE size IS NULL AND short || '.' || column_name IN (
    'patient.SiteCode', 'baseline.SiteCode', 'covid.SiteCode', 'adverse_event.SiteCode',
    'adverse_event.FacilityID', 'baseline.PatientID', 'adherence.PatientID', 'status.FacilityName',
    'lab.FacilityName', 'patient.RegistrationDate', 'lab.TestResult'
) OR size > CASE
    WHEN column_name = 'PatientID' THEN if(short = 'adverse_event', NULL, 30)
    WHEN column_name = 'FacilityName'
        THEN if(short IN ('art', 'status', 'ipt', 'depression', 'allergy_chronic'), 50, 100)
    WHEN short = 'allergy_chronic' AND column_name IN (
        'ChronicIllness', 'AllergicReaction', 'Skin', 'ENT', 'CVS', 'Abdomen', 'CNS'
    ) THEN 200
    ELSE MAP {
        'patient.Gender': 10, 'patient.Pkv': 20, 'patient.Region': 100, 'patient.Occupation': 100,
        'patient.arv_first_regimen': 200, 'patient.cur_arv_meds': 200,
        'visit.BP': 50, 'visit.OI': 200, 'visit.Adherence': 200, 'visit.CurrentRegimen': 200,
        'visit.ClinicalNotes': 500, 'art.Gender': 50, 'art.StartRegimen': 50,
        'art.LastRegimen': 100, 'pharmacy.Drug': 100, 'lab.LabReason': 200, 'ipt.TestResult': 100,
        'defaulter_tracing.ReasonForMissedAppointment': 30, 'defaulter_tracing.CauseOfDeath': 30,
        'defaulter_tracing.Comments': 250, 'contact.PartnerPersonID': 100
    }[short || '.' || column_name]
END
GROUP BY ALL
