-- The selected sites' plausible treatment summaries.
-- uses: art_extract, selected_sites
SELECT
    PatientPK,
    coalesce(PatientID, PatientPK::TEXT) AS PatientID,
    SiteCode, FacilityName, DOB, AgeEnrollment, AgeARTStart, AgeLastVisit, RegistrationDate,
    Gender, StartARTDate, StartRegimen,
    coalesce(StartRegimenLineCategory, 'unknown') AS StartRegimenLine,
    coalesce(LastRegimen, 'unknown') AS LastRegimen,
    coalesce(LastRegimenLine, '1') AS LastRegimenLine,
    Duration,
    coalesce(ExpectedReturn, LastVisit + INTERVAL 21 DAY) AS ExpectedReturn,
    'Government' AS Provider,
    LastVisit, ExitReason, ExitDate
FROM art_extract
WHERE SiteCode IN (FROM selected_sites) AND StartARTDate <= LastVisit
