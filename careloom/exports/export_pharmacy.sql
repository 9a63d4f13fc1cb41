-- The selected sites' dispensings since 1997.
-- uses: pharmacy_extract, selected_sites
SELECT * EXCLUDE (FacilityName) REPLACE (
    coalesce(PatientID, PatientPK::TEXT) AS PatientID,
    coalesce(ExpectedReturn, DispenseDate + INTERVAL 21 DAY) AS ExpectedReturn
)
FROM pharmacy_extract
WHERE SiteCode IN (FROM selected_sites) AND year(DispenseDate) >= 1997
