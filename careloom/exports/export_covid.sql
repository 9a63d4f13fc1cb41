-- The COVID assessments of the selected sites' patients.
-- uses: covid_extract, patient_extract, selected_sites
WITH vaccines (code, label) AS (
    VALUES ('11900', 'ASTRAZENECA'), ('11901', 'JOHNSON AND JOHNSON'), ('11902', 'MODERNA'),
        ('11903', 'PFIZER'), ('11904', 'SPUTNIK'), ('11905', 'SINOPHARM'), ('1067', 'UNKNOWN')
)
SELECT c.* EXCLUDE (NextCovidAssessmentDate, HospitalAdmission) REPLACE (
    p.SiteCode AS SiteCode,
    p.FacilityName AS FacilityName,
    one.label AS FirstDoseVaccineAdministered,
    two.label AS SecondDoseVaccineAdministered,
    boost.label AS BoosterVaccine,
    MAP {'1065': 'Yes', '1066': 'No'}[c.ReceivedCOVID19Vaccine] AS ReceivedCOVID19Vaccine,
    MAP {'1065': 'Yes', '1066': 'No'}[c.BoosterGiven] AS BoosterGiven,
    MAP {'11907': 'Partially Vaccinated', '2208': 'Fully Vaccinated'}[c.VaccinationStatus]
        AS VaccinationStatus,
    if(c.VaccineVerification = '2300', 'Yes', NULL) AS VaccineVerification
)
FROM covid_extract c
JOIN patient_extract p ON p.PatientPK = c.PatientPK
LEFT JOIN vaccines one ON one.code = c.FirstDoseVaccineAdministered
LEFT JOIN vaccines two ON two.code = c.SecondDoseVaccineAdministered
LEFT JOIN vaccines boost ON boost.code = c.BoosterVaccine
WHERE p.SiteCode IN (FROM selected_sites)
