-- Viral load testing and suppression among active patients treated for six months.
-- uses: patient_care_status, current_summary, lab_results
SELECT
    SiteCode,
    count(*) AS eligible,
    count(copies) AS tested,
    count(*) FILTER (copies < 1000) AS suppressed,
    ((2000000 * tested + eligible) // (2 * eligible) * 0.0001)::DECIMAL(10, 4) AS tested_percent,
    ((2000000 * suppressed + tested) // nullif(2 * tested, 0) * 0.0001)::DECIMAL(10, 4)
        AS suppressed_percent
FROM current_summary
LEFT JOIN (
    SELECT person_id, arg_max(viral_load, (test_datetime, viral_load)) AS copies
    FROM lab_results
    WHERE test_datetime >= '2022-05-01' AND test_datetime < '2023-05-01'
    GROUP BY person_id
) USING (person_id)
JOIN patient_care_status ON PatientPK = person_id
WHERE StatusAtCCC = 'active' AND arv_first_regimen_start_date < '2022-11-01'
GROUP BY SiteCode
