-- Raw and packed answers counted per concept and compared.
-- uses: unpack_observations
WITH raw AS (
    SELECT encounter_id, concept_id, count(*) AS n
    FROM obs
    WHERE voided = 0 AND (
        value_coded NOTNULL OR value_numeric NOTNULL OR value_datetime NOTNULL
        OR value_text NOTNULL OR value_drug NOTNULL OR value_modifier NOTNULL
    )
    GROUP BY ALL
),
packed AS (SELECT encounter_id, concept_id, count(*) AS n FROM unpack_observations GROUP BY ALL),
gaps AS (
    SELECT
        encounter_id,
        sum(greatest(coalesce(raw.n, 0) - coalesce(packed.n, 0), 0)) AS lacking,
        sum(greatest(coalesce(packed.n, 0) - coalesce(raw.n, 0), 0)) AS added
    FROM raw
    FULL JOIN packed USING (encounter_id, concept_id)
    GROUP BY encounter_id
)
SELECT
    encounter_id,
    coalesce(e.patient_id, f.person_id) AS person_id,
    CASE
        WHEN f.encounter_id IS NULL THEN if(e.voided = 0, 'not_packed', NULL)
        WHEN e.voided IS DISTINCT FROM 0 THEN 'not_live'
        WHEN lacking > 0 OR added > 0 THEN 'answers_differ'
    END AS problem,
    coalesce(lacking, 0)::BIGINT AS missing_answers,
    coalesce(added, 0)::BIGINT AS extra_answers
FROM encounter e
FULL JOIN flat_obs f USING (encounter_id)
LEFT JOIN gaps USING (encounter_id)
WHERE problem IS NOT NULL
