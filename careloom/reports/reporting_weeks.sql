-- The Sunday-based weeks with their encounters.
SELECT
    strftime(day - dayofweek(day)::INT, '%Y%U')::INT AS week,
    min(day) AS start_date,
    max(day) AS end_date,
    count(encounter_id) AS encounters,
    count(DISTINCT patient_id) AS patients
FROM (
    SELECT range::DATE AS day FROM range(DATE '2021-01-01', DATE '2023-05-01', INTERVAL 1 DAY)
)
LEFT JOIN (FROM encounter WHERE voided = 0) ON encounter_datetime::DATE = day
GROUP BY week
