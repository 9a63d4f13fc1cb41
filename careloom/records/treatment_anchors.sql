-- The day of treatment start, else of enrolment, on each person's last summary row.
SELECT person_id, coalesce(arv_first_regimen_start_date, enrollment_date)::DATE AS anchor_date
FROM hiv_summary
QUALIFY anchor_date IS NOT NULL AND row_number()
    OVER (PARTITION BY person_id ORDER BY encounter_datetime DESC, encounter_id DESC) = 1
