-- One row per packed entry.
SELECT
    person_id,
    encounter_id,
    position::INT AS position,
    concept::INT AS concept_id,
    value,
    if(regexp_full_match(value, '-?[0-9]+(\.[0-9]+)?'), try_cast(value AS DOUBLE), NULL)
        AS value_number,
    if(
        regexp_full_match(value, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND value >= '0001',
        try_cast(value AS DATE),
        NULL
    ) AS value_date
FROM (
    SELECT
        person_id,
        encounter_id,
        generate_subscripts(concepts, 1) AS position,
        unnest(concepts) AS concept,
        unnest(texts) AS value
    FROM (
        SELECT
            *,
            regexp_extract_all(obs, '(?s)!!([1-9][0-9]{0,8})=(.*?)!!', 1) AS concepts,
            regexp_extract_all(obs, '(?s)!!([1-9][0-9]{0,8})=(.*?)!!', 2) AS texts
        FROM flat_obs
    )
)
