-- The selected sites' visits since 1997.
-- uses: visit_extract, selected_sites
SELECT
    * REPLACE (coalesce(PatientID, PatientPK::TEXT) AS PatientID) RENAME (MUAC AS Muac),
    'GeneralPopulation' AS PopulationType
FROM visit_extract
WHERE SiteCode IN (FROM selected_sites) AND year(VisitDate) >= 1997
