-- The selected sites' patients.
-- uses: patient_extract, selected_sites
SELECT
    Pkv, PatientPK, SiteCode,
    coalesce(PatientID, PatientPK::TEXT) AS PatientID,
    SiteCode AS FacilityID,
    FacilityName, Gender, DOB, RegistrationDate,
    RegistrationDate AS RegistrationAtCCC,
    Region, LastVisit,
    if(DateConfirmedHIVPositive = '1900-01-01', TIMESTAMP '1997-01-01', DateConfirmedHIVPositive)
        AS DateConfirmedHIVPositive,
    StatusAtCCC,
    'GeneralPopulation' AS PopulationType,
    Occupation
FROM patient_extract
WHERE SiteCode IN (FROM selected_sites)
