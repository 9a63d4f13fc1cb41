-- The persons whose record is marked as a test patient.
SELECT person_id
FROM (SELECT person_id, unnest(attributes) AS a FROM person)
WHERE a.voided = 0 AND a.person_attribute_type_id = 28 AND a.value ILIKE 'true'
