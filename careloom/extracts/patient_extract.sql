-- The master table of HIV patients.
-- uses: patient_care_status, current_summary, patient_demographics, person_numbers, regimen_names
SELECT
    s.PatientPK,
    d.Pkv,
    s.SiteCode,
    n.clinic_number AS PatientID,
    s.FacilityName,
    d.Gender,
    d.DOB,
    CASE
        WHEN d.DOB IS NULL OR c.enrollment_date IS NULL OR year(c.enrollment_date) < 1900 THEN NULL
        WHEN c.enrollment_date < '1900-01-02'
            THEN if(d.DOB > '1997-01-01', d.DOB + INTERVAL 30 DAY, TIMESTAMP '1997-01-01')
        WHEN c.enrollment_date < d.DOB THEN d.DOB + INTERVAL 30 DAY
        ELSE c.enrollment_date
    END AS RegistrationDate,
    l.state_province AS Region,
    c.encounter_datetime::DATE::TIMESTAMP AS LastVisit,
    RegistrationDate AS DateConfirmedHIVPositive,
    s.StatusAtCCC,
    c.rtc_date::DATE AS rtc_date,
    coalesce(began_on.regimen_name, 'unknown') AS arv_first_regimen,
    coalesce(c.arv_first_regimen_start_date, c.enrollment_date)::DATE AS arv_start_date,
    now_on.regimen_name AS cur_arv_meds,
    c.cur_arv_line,
    d.Occupation
FROM patient_care_status s
JOIN current_summary c ON c.person_id = s.PatientPK
JOIN site_location l ON l.location_id = c.location_id
LEFT JOIN patient_demographics d ON d.PatientPK = s.PatientPK
LEFT JOIN person_numbers n ON n.person_id = s.PatientPK
LEFT JOIN regimen_names began_on ON began_on.regimen = nullif(c.arv_first_regimen, '')
LEFT JOIN regimen_names now_on ON now_on.regimen = c.cur_arv_meds
