-- Whether each patient seen in the period is deceased, transferred, lost or active.
-- uses: numbered_summary
SELECT
    person_id,
    max(encounter_datetime) AS last_encounter_datetime,
    arg_max(rtc_date, n) AS last_rtc_date,
    last_rtc_date + INTERVAL 28 DAY AS after_28,
    arg_max(death_date, n) AS last_death_date,
    if(last_encounter_datetime > last_death_date, 'Wrong', '') AS death_status,
    CASE
        WHEN count(death_date) > 0 OR arg_max(patient_care_status, n) = 159 THEN 'DECEASED'
        WHEN arg_max(patient_care_status, n) = 9887 THEN 'Transfer Out'
        ELSE if(after_28 < '2023-04-30', 'LTFU', 'Active')
    END AS care_status
FROM numbered_summary
WHERE in_period
GROUP BY person_id
HAVING count(rtc_date) > 0
