-- Each first high viral load with its repeat test and the counselling between.
-- uses: lab_results
WITH highs AS (
    SELECT person_id, test_datetime AS high_at, viral_load AS high_result
    FROM lab_results
    WHERE viral_load >= 1000
    QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY test_datetime, viral_load) = 1
),
repeats AS (
    SELECT h.*, r.test_datetime AS repeat_at, r.viral_load AS repeat_result
    FROM highs h
    LEFT JOIN (FROM lab_results WHERE viral_load IS NOT NULL) r
        ON r.person_id = h.person_id AND r.test_datetime::DATE >= h.high_at::DATE + 90
    QUALIFY row_number() OVER (PARTITION BY h.person_id ORDER BY r.test_datetime, r.viral_load) = 1
)
SELECT
    person_id,
    high_at,
    high_result,
    (
        SELECT count(DISTINCT encounter_datetime::DATE)
        FROM encounter
        WHERE patient_id = person_id AND voided = 0 AND encounter_type = 110
            AND encounter_datetime::DATE
                BETWEEN high_at::DATE AND coalesce(repeat_at, encounter_datetime)::DATE
    ) AS sessions,
    repeat_at,
    repeat_result,
    if(repeat_at IS NULL, 'no_repeat', if(repeat_result >= 1000, 'unsuppressed', 'suppressed'))
        AS outcome
FROM repeats
