-- The selected sites' violence screenings.
-- uses: gbv_extract, selected_sites
SELECT
    PatientPK AS patientPK,
    SiteCode AS siteCode,
    PatientID AS patientID,
    FacilityName,
    VisitID AS visitID,
    VisitDate AS visitDate,
    ['NO', 'Yes'][IPV + 1] AS ipv,
    ['NO', 'Yes'][PhysicalIPV + 1] AS physicalIPV,
    ['NO', 'Yes'][EmotionalIPV + 1] AS emotionalIPV,
    ['NO', 'Yes'][SexualIPV + 1] AS sexualIPV,
    ['NO', 'Yes'][IPVRelationship + 1] AS ipvRelationship
FROM gbv_extract
WHERE SiteCode IN (FROM selected_sites)
