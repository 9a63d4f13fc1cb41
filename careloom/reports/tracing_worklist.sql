-- Overdue patients without an outreach contact since they were due.
-- uses: patient_care_status, current_summary, person_numbers, made_up_persons
SELECT *
FROM (
    SELECT
        SiteCode,
        PatientPK,
        clinic_number AS PatientID,
        DueDate,
        DaysLate,
        StatusAtCCC,
        (
            SELECT max(o.encounter_datetime) FROM hiv_summary o
            WHERE o.person_id = PatientPK AND o.encounter_type = 21
                AND o.encounter_datetime < '2023-05-01'
        ) AS LastOutreach
    FROM current_summary c
    LEFT JOIN person_numbers USING (person_id)
    JOIN patient_care_status ON PatientPK = person_id
    WHERE DaysLate >= 1
        AND c.person_id NOT IN (FROM made_up_persons)
        AND c.person_id NOT IN (SELECT person_id FROM person WHERE voided <> 0)
        AND c.person_id NOT IN (
            SELECT person_id FROM hiv_summary s
            WHERE death_date IS NOT NULL OR patient_care_status = 159
                OR (transfer_out_date IS NOT NULL OR patient_care_status = 9887) AND NOT EXISTS (
                    FROM hiv_summary back
                    WHERE back.person_id = s.person_id AND back.is_clinical_encounter = 1
                        AND (back.encounter_datetime, back.encounter_id)
                            > (s.encounter_datetime, s.encounter_id)
                )
        )
)
WHERE (LastOutreach > DueDate) IS NOT TRUE
