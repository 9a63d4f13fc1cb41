-- Each patient's last outreach contact in the period.
-- uses: numbered_summary
SELECT
    person_id,
    arg_max(patient_care_status, n) AS last_out_reach_visit_status,
    max(encounter_datetime) AS last_out_reach_visit_date
FROM numbered_summary
WHERE in_period AND encounter_type = 21
GROUP BY person_id
