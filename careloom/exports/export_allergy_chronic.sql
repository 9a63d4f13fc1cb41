-- The selected sites' allergies, illnesses and findings.
-- uses: allergy_chronic_extract, selected_sites
SELECT
    PatientPK, SiteCode,
    coalesce(PatientID, PatientPK::TEXT) AS PatientID,
    FacilityName, VisitID, VisitDate,
    SiteCode AS FacilityId,
    ChronicIllness,
    if(knownAllergies = 1, 'YES', NULL) AS knownAllergies,
    AllergyCausativeAgent, AllergicReaction, Skin, ENT, Chest, CVS, Abdomen, CNS, Genitourinary
FROM allergy_chronic_extract
WHERE SiteCode IN (FROM selected_sites)
