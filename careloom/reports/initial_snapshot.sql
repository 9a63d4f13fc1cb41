-- Each patient's earliest non-null values in the period.
-- uses: numbered_summary
SELECT
    person_id,
    arg_min(cd4_1, n) AS enrollment_cd4_1,
    arg_min(cd4_1_date, n) AS enrollment_cd4_1_date,
    arg_min(cur_arv_meds, n) AS first_arv_meds,
    if(bool_or(arv_first_regimen_start_date = '1900-01-01'), NULL, arg_min(location_id, n))
        AS arv_start_location
FROM numbered_summary
WHERE in_period
GROUP BY person_id
