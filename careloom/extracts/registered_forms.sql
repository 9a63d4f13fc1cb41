-- The packed forms of master-table patients at a site, with the usual header.
-- uses: packed_forms, patient_extract, mapped_locations
SELECT
    p.PatientPK,
    m.SiteCode,
    p.PatientID,
    m.FacilityName,
    f.encounter_id AS VisitID,
    f.encounter_datetime AS VisitDate,
    f.*
FROM packed_forms f
JOIN patient_extract p ON p.PatientPK = f.person_id
JOIN mapped_locations m ON m.location_id = f.location_id
