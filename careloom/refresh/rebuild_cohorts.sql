-- The members of each standing cohort.
SELECT 'patients' AS cohort, person_id FROM hiv_summary
    WHERE is_clinical_encounter = 1 AND next_clinical_datetime_hiv IS NULL
UNION SELECT 'pharmacy', person_id FROM hiv_summary
    WHERE cur_arv_meds IS NOT NULL AND date_created >= '2022-10-01'
UNION SELECT 'visits', person_id FROM hiv_summary
    WHERE date_created >= '2022-01-01'
UNION SELECT 'baselines', person_id FROM hiv_summary
    WHERE coalesce(arv_first_regimen_start_date, enrollment_date) IS NOT NULL
        AND encounter_datetime >= '2021-12-01'
UNION SELECT 'ipt', person_id FROM hiv_summary
    WHERE encounter_type IN (1, 2) AND encounter_datetime >= '2021-04-01'
UNION SELECT 'labs', person_id FROM obs
    WHERE voided = 0 AND concept_id IN (856, 730, 5497) AND date_created >= '2022-09-01'
UNION SELECT 'depression', person_id FROM obs
    WHERE voided = 0 AND concept_id BETWEEN 7806 AND 7814 AND date_created >= '2022-01-01'
UNION SELECT 'alcohol', person_id FROM obs
    WHERE concept_id = 5319 AND date_created >= '2021-04-01'
        AND encounter_id IN (SELECT encounter_id FROM encounter WHERE encounter_type = 1)
UNION SELECT if(encounter_type = 208, 'covid', 'tracing'), patient_id FROM encounter
    WHERE voided = 0 AND encounter_type IN (208, 21) AND date_created >= '2022-04-04'
UNION SELECT 'contacts', patient_id FROM encounter
    WHERE encounter_type = 243 AND date_created >= '2021-05-01'
UNION SELECT 'adherence', patient_id FROM encounter
    WHERE voided = 0 AND encounter_type IN (2, 106, 110, 129) AND encounter_datetime >= '2021-04-01'
UNION SELECT 'ovc', patient_id FROM patient_program
    WHERE voided = 0 AND program_id = 2 AND location_id <> 195 AND date_created >= '2021-04-01'
