-- The smallest preferred name of each concept, under its number as text.
SELECT concept_id::TEXT AS code, min(name) AS label
FROM concept_name
WHERE voided = 0 AND locale_preferred = 1
GROUP BY concept_id
