-- Each observation group packed.
-- uses: valued_observations
SELECT
    obs_group_id,
    count(*) AS members,
    string_agg(
        '!!' || concept_id || '=' || value || '!!', ' ## '
        ORDER BY concept_id, value_coded NULLS FIRST, obs_id
    ) AS obs,
    string_agg(
        '!!' || concept_id || '=' || strftime(obs_datetime, '%Y-%m-%d') || '!!', ' ## '
        ORDER BY concept_id, value_coded NULLS FIRST, obs_id
    ) FILTER (WHERE value IS NOT NULL) AS obs_datetimes,
    max(date_created) AS max_date_created
FROM valued_observations
WHERE obs_group_id IS NOT NULL
GROUP BY obs_group_id
