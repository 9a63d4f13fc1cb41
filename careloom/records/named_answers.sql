-- Live observations, once for each preferred name of their coded answer.
SELECT o.encounter_id, o.person_id, o.concept_id, o.obs_group_id, c.name
FROM obs o
JOIN concept_name c ON c.concept_id = o.value_coded
WHERE o.voided = 0 AND c.voided = 0 AND c.locale_preferred = 1
