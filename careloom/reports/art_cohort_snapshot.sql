-- The latest non-null values of those who started treatment in the period.
-- uses: numbered_summary
SELECT
    person_id,
    arg_max(vl_1, n) AS last_vl_1,
    arg_max(vl_1_date, n) AS last_vl_1_date,
    arg_max(vl_2, n) AS vl_2,
    arg_max(vl_2_date, n) AS vl_2_date,
    arg_max(cd4_1, n) AS cd4_1_latest,
    arg_max(cd4_1_date, n) AS cd4_1_date_latest,
    arg_max(enrollment_date, n) AS enrollment_date,
    arg_max(arv_first_regimen_start_date, n) AS arv_first_regimen_start_date,
    arg_max(cur_arv_adherence, n) AS cur_arv_adherence,
    arg_max(cur_arv_meds, n) AS cur_arv_meds,
    arg_max(cur_who_stage, n) AS cur_who_stage,
    arg_max(location_id, n) AS last_location,
    arg_max(encounter_type, n) AS last_encounter_type
FROM numbered_summary
WHERE arv_first_regimen_start_date BETWEEN '2022-05-01' AND '2023-04-30'
GROUP BY person_id
