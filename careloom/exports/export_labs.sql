-- The lab results of the selected sites' patients.
-- uses: lab_extract, selected_sites
SELECT * REPLACE (coalesce(PatientID, PatientPK::TEXT) AS PatientID) RENAME (LabReason AS Reason)
FROM lab_extract
WHERE SiteCode IN (FROM selected_sites)
