-- The size of each care extract.
-- uses: patient_extract, visit_extract, art_extract, status_extract, pharmacy_extract
-- uses: lab_extract, baseline_extract, ipt_extract, covid_extract, defaulter_tracing_extract
-- uses: depression_extract, adherence_extract, gbv_extract, alcohol_extract
-- uses: allergy_chronic_extract, contact_extract, ovc_extract, adverse_event_extract
SELECT
    extract_name,
    coalesce(len(patients), 0) AS row_count,
    coalesce(list_unique(patients), 0)::BIGINT AS patient_count
FROM (
    SELECT 'patient_extract', list(PatientPK) FROM patient_extract
    UNION ALL SELECT 'visit_extract', list(PatientPK) FROM visit_extract
    UNION ALL SELECT 'art_extract', list(PatientPK) FROM art_extract
    UNION ALL SELECT 'status_extract', list(PatientPK) FROM status_extract
    UNION ALL SELECT 'pharmacy_extract', list(PatientPK) FROM pharmacy_extract
    UNION ALL SELECT 'lab_extract', list(PatientPK) FROM lab_extract
    UNION ALL SELECT 'baseline_extract', list(PatientPK) FROM baseline_extract
    UNION ALL SELECT 'ipt_extract', list(PatientPK) FROM ipt_extract
    UNION ALL SELECT 'covid_extract', list(PatientPK) FROM covid_extract
    UNION ALL SELECT 'defaulter_tracing_extract', list(PatientPK) FROM defaulter_tracing_extract
    UNION ALL SELECT 'depression_extract', list(PatientPK) FROM depression_extract
    UNION ALL SELECT 'adherence_extract', list(PatientPK) FROM adherence_extract
    UNION ALL SELECT 'gbv_extract', list(PatientPK) FROM gbv_extract
    UNION ALL SELECT 'alcohol_extract', list(PatientPK) FROM alcohol_extract
    UNION ALL SELECT 'allergy_chronic_extract', list(PatientPK) FROM allergy_chronic_extract
    UNION ALL SELECT 'contact_extract', list(PatientPK) FROM contact_extract
    UNION ALL SELECT 'ovc_extract', list(PatientPK) FROM ovc_extract
    UNION ALL SELECT 'adverse_event_extract', list(PatientPK) FROM adverse_event_extract
) AS extracts (extract_name, patients)
