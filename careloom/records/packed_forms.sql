-- Each packed form with `said`, a map from concept to the ways of reading its values.
-- uses: unpack_observations
SELECT flat_obs.* EXCLUDE (obs), said
FROM flat_obs
LEFT JOIN (
    SELECT encounter_id, map_from_entries(list((concept_id, reading))) AS said
    FROM (
        SELECT
            encounter_id,
            concept_id,
            struct_pack(
                answers := list(value),
                as_text := string_agg(value, ' ## ' ORDER BY position),
                as_number := first(value_number ORDER BY position),
                as_integer := try_cast(round(first(value_number ORDER BY position)) AS INT),
                as_day := first(value_date ORDER BY position)::TIMESTAMP
            ) AS reading
        FROM unpack_observations
        GROUP BY encounter_id, concept_id
    )
    GROUP BY encounter_id
) USING (encounter_id)
