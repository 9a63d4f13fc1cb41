-- The selected sites' patients who have left care.
-- uses: status_extract, selected_sites
SELECT
    PatientPK, SiteCode,
    coalesce(PatientID, PatientPK::TEXT) AS PatientID,
    FacilityName, ExitDescription, ExitDate, ExitReason,
    NULL::TEXT AS ReasonForDeath,
    NULL::TEXT AS SpecificDeathReason,
    EffectiveDiscontinuationDate,
    NULL::TIMESTAMP AS DeathDate
FROM status_extract
WHERE SiteCode IN (FROM selected_sites)
