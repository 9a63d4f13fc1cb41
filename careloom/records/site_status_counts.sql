-- Patients per site and status.
-- uses: patient_care_status
SELECT SiteCode, StatusAtCCC, count(*) AS patients FROM patient_care_status GROUP BY ALL
