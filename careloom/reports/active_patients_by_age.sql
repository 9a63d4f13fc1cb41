-- Active patients per site, sex and age band.
-- uses: patient_care_status
SELECT
    SiteCode,
    coalesce(MAP {'F': 'F', 'M': 'M'}[upper(trim(gender, ' '))], 'unknown') AS sex,
    coalesce(band, 'unknown') AS age_band,
    count(*) AS patients
FROM patient_care_status
LEFT JOIN (FROM person WHERE voided = 0) ON person_id = PatientPK
LEFT JOIN (
    VALUES (0, 0, '<1'), (1, 4, '1-4'), (65, 9999, '65+')
    UNION ALL SELECT range, range + 4, range || '-' || (range + 4) FROM range(5, 65, 5)
) AS bands (youngest, oldest, band)
    ON 2023 - year(birthdate) - (month(birthdate) > 4)::INT BETWEEN youngest AND oldest
WHERE StatusAtCCC = 'active'
GROUP BY ALL
