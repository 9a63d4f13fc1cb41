-- The selected sites' alcohol screenings.
-- uses: alcohol_extract, selected_sites
SELECT
    PatientPK, SiteCode, PatientID, FacilityName, VisitID, VisitDate,
    MAP {
        1090: 'Never',
        1091: 'Monthly or less',
        1092: '2 to 4 times a month',
        1093: '2 to 3 times a week',
        1094: '4 or More Times a Week',
        1095: '4 or More Times a Week'
    }[DrinkAlcohol] AS DrinkingAlcohol,
    NULL::TEXT AS Smoking,
    NULL::TEXT AS DrugUse
FROM alcohol_extract
WHERE SiteCode IN (FROM selected_sites)
