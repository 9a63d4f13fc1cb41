-- Each packed assessment is paired with itself and all the person's earlier ones.
-- uses: covid_assessments, packed_forms
WITH screened AS (
    SELECT
        person_id,
        encounter_id,
        said,
        row_number() OVER (PARTITION BY person_id ORDER BY a.encounter_datetime, encounter_id) AS n
    FROM covid_assessments a
    JOIN packed_forms USING (encounter_id, person_id)
),
history AS (
    SELECT now.person_id, now.encounter_id, past.said, past.n
    FROM screened now
    JOIN screened past ON past.person_id = now.person_id AND past.n <= now.n
)
SELECT
    person_id AS PatientPK,
    encounter_id AS VisitID,
    arg_max_null(said[11909].as_integer::TEXT, n) FILTER (said[11909] NOTNULL) AS COVID19TestEver,
    arg_max_null(said[11124].as_integer::TEXT, n) FILTER (said[11124] NOTNULL)
        AS COVID19Presentation,
    arg_max_null(if(said[11899] NOTNULL, said[11899].as_integer::TEXT, '1065'), n)
        FILTER (said[11899] NOTNULL OR list_has_any(said[10485].answers, ['1', '2']))
        AS ReceivedCOVID19Vaccine,
    arg_max_null(said[11911].as_integer::TEXT, n) FILTER (said[11911] NOTNULL) AS BoosterGiven,
    arg_max_null(said[11908].as_integer::TEXT, n) FILTER (said[11909] NOTNULL) AS COVID19TestResult,
    arg_max_null(said[9728].as_day, n) FILTER (said[9728] NOTNULL) AS COVID19TestDate,
    arg_max_null(said[6419].as_integer::TEXT, n) FILTER (said[6419] NOTNULL) AS HospitalAdmission,
    arg_max_null(said[11912].as_integer::TEXT, n) FILTER (said[11912] NOTNULL) AS AdmissionUnit,
    arg_max_null(said[11916].as_integer::TEXT, n) FILTER (said[11916] NOTNULL)
        AS SupplementalOxygenReceived
FROM history
GROUP BY person_id, encounter_id
