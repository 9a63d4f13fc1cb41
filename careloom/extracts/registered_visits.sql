-- The distinct summary encounters of master-table patients at a site, with the usual header.
-- uses: summary_encounters, patient_extract, mapped_locations
SELECT
    p.PatientPK,
    m.SiteCode,
    p.PatientID,
    m.FacilityName,
    e.encounter_id AS VisitID,
    e.encounter_datetime AS VisitDate,
    e.*
FROM summary_encounters e
JOIN patient_extract p ON p.PatientPK = e.person_id
JOIN mapped_locations m ON m.location_id = e.location_id
