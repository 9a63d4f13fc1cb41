-- Clinical rows whose pointer is not the time of the next clinical row.
-- uses: summary_encounters
SELECT
    encounter_id,
    person_id,
    next_clinical_datetime_hiv AS recorded_next,
    lead(encounter_datetime)
        OVER (PARTITION BY person_id ORDER BY encounter_datetime, encounter_id) AS actual_next,
    if(recorded_next IS NULL, 'not_set', if(actual_next IS NULL, 'dangling', 'wrong_time')) AS fault
FROM summary_encounters
WHERE is_clinical_encounter = 1
QUALIFY recorded_next IS DISTINCT FROM actual_next
