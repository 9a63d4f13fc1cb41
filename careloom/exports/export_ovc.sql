-- The selected sites' visits of vulnerable children.
-- uses: ovc_extract, selected_sites
SELECT
    PatientPK AS patientPK,
    SiteCode AS siteCode,
    PatientID AS patientID,
    FacilityName AS facilityName,
    VisitID AS visitID,
    VisitDate AS visitDate,
    SiteCode AS facilityId,
    OVCEnrollmentDate AS ovcEnrollmentDate,
    OVCExitReason AS ovcExitReason,
    ExitDate AS exitDate
FROM ovc_extract
WHERE SiteCode IN (FROM selected_sites)
