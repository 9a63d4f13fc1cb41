-- Each patient's last known social answers in the period.
-- uses: packed_forms
SELECT
    person_id,
    arg_max(answer, visit) FILTER (question = 5573) AS last_number_of_siblings,
    arg_max(answer, visit) FILTER (question = 1054) AS last_marital_status,
    arg_max(answer, visit) FILTER (question = 1972) AS last_occupation,
    arg_max(answer, visit) FILTER (question = 7369) AS last_nutrition_status,
    arg_max(answer, visit) FILTER (question = 6596) AS last_child_disclosure_status,
    arg_max(answer, visit) FILTER (question = 6096) AS last_discordant_couple,
    arg_max(answer, visit) FILTER (question = 1605) AS last_education_level
FROM (
    SELECT
        person_id,
        (encounter_datetime, encounter_id) AS visit,
        unnest(map_keys(said)) AS question,
        unnest(map_values(said)).as_integer AS answer
    FROM packed_forms
    WHERE encounter_datetime BETWEEN '2022-05-01' AND '2023-04-30'
)
WHERE answer IS NOT NULL AND (question = 5573 OR answer NOT IN (1067, 1175))
GROUP BY person_id
HAVING bool_or(question IN (5573, 1054, 1972, 7369, 6596, 6096))
