-- Each patient's first clinical visit in the period after the day treatment began.
-- uses: numbered_summary
SELECT
    person_id,
    arg_min(scheduled_visit, n) AS tx_second_visit_status,
    min(encounter_datetime) AS tx_second_visit_date_time
FROM numbered_summary
WHERE in_period
    AND is_clinical_encounter = 1
    AND encounter_datetime::DATE > arv_first_regimen_start_date::DATE
GROUP BY person_id
