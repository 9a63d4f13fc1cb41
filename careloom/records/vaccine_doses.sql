-- The doses and the booster recorded on each assessment.
-- uses: covid_assessments
WITH shots AS (
    SELECT
        head.encounter_id,
        head.concept_id AS kind,
        min(if(m.concept_id = 10485, m.value_numeric, NULL)) AS shot,
        min(if(m.concept_id = 10958, m.value_datetime, NULL))::DATE::TIMESTAMP AS given,
        min(if(m.concept_id = 984, m.value_coded, NULL))::TEXT AS product,
        min(if(m.concept_id = 2300, m.value_coded, NULL))::TEXT AS status,
        min(if(m.concept_id = 11906, m.value_coded, NULL))::TEXT AS proof
    FROM obs head
    JOIN obs m ON m.obs_group_id = head.obs_id
    WHERE head.voided = 0 AND m.voided = 0 AND head.concept_id IN (1390, 1944)
    GROUP BY head.encounter_id, head.concept_id, head.obs_id
    QUALIFY head.obs_id = max(head.obs_id) OVER (PARTITION BY head.encounter_id, kind, shot)
)
SELECT
    a.person_id AS PatientPK,
    a.encounter_id AS VisitID,
    one.given AS DateGivenFirstDose,
    one.product AS FirstDoseVaccineAdministered,
    two.given AS DateGivenSecondDose,
    two.product AS SecondDoseVaccineAdministered,
    coalesce(two.status, one.status) AS VaccinationStatus,
    coalesce(two.proof, one.proof) AS VaccineVerification,
    two.proof AS VaccineVerificationSecondDose,
    boost.product AS BoosterVaccine,
    boost.given AS BoosterDoseDate,
    boost.proof AS BoosterDoseVerified
FROM covid_assessments a
LEFT JOIN (FROM shots WHERE kind = 1390 AND shot = 1) one USING (encounter_id)
LEFT JOIN (FROM shots WHERE kind = 1390 AND shot = 2) two USING (encounter_id)
LEFT JOIN (FROM shots WHERE kind = 1944 AND shot = 1) boost USING (encounter_id)
