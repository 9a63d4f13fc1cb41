-- The baselines of the selected sites' patients.
-- uses: baseline_extract, selected_sites
SELECT * REPLACE (if(regexp_matches(PatientID, '[^ ]'), PatientID, PatientPK::TEXT) AS PatientID)
FROM baseline_extract
WHERE SiteCode IN (FROM selected_sites)
