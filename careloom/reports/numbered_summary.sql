-- The summary rows, numbered in visit order, and whether they lie in the reporting period.
SELECT
    *,
    row_number() OVER (PARTITION BY person_id ORDER BY encounter_datetime, encounter_id) AS n,
    encounter_datetime BETWEEN '2022-05-01' AND '2023-04-30' AS in_period
FROM hiv_summary
