-- The packed text that each missing or differing form should have.
-- uses: unpack_observations, valued_observations
WITH raw AS (
    SELECT encounter_id, concept_id, value FROM valued_observations WHERE value IS NOT NULL
),
packed AS (SELECT encounter_id, concept_id, value FROM unpack_observations),
differing AS ((FROM raw EXCEPT ALL FROM packed) UNION ALL (FROM packed EXCEPT ALL FROM raw)),
repacked AS (
    SELECT
        encounter_id,
        e.patient_id AS person_id,
        if(f.person_id IS NULL, 'not_packed', 'answers_differ') AS problem,
        string_agg(
            '!!' || concept_id || '=' || value || '!!', ' ## '
            ORDER BY concept_id, value_coded NULLS FIRST, obs_id
        ) AS obs,
        max(o.date_created) AS max_date_created
    FROM encounter e
    LEFT JOIN flat_obs f USING (encounter_id)
    LEFT JOIN valued_observations o USING (encounter_id)
    WHERE e.voided = 0
        AND (f.person_id IS NULL OR encounter_id IN (SELECT encounter_id FROM differing))
    GROUP BY ALL
)
FROM repacked r
ANTI JOIN flat_obs f ON f.encounter_id = r.encounter_id AND f.obs IS NOT DISTINCT FROM r.obs
