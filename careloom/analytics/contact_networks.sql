-- Everyone whom each person can reach over contact listings.
WITH RECURSIVE numbers AS (
    SELECT regexp_replace(identifier, '[- ]', '', 'g') AS form, min(patient_id) AS holder
    FROM patient_identifier
    WHERE voided = 0 AND identifier_type = 28 AND regexp_matches(identifier, '[^-0 ]')
    GROUP BY form
    HAVING count(DISTINCT patient_id) = 1
),
listed AS (
    SELECT e.patient_id AS lister, holder
    FROM obs o
    JOIN encounter e USING (encounter_id)
    JOIN numbers ON form = regexp_replace(o.value_text, '[- ]', '', 'g')
    WHERE o.voided = 0 AND o.concept_id = 9775 AND o.obs_group_id IS NOT NULL
        AND e.voided = 0 AND e.encounter_type = 243 AND e.patient_id <> holder
),
pairs (a, b) AS (SELECT lister, holder FROM listed UNION SELECT holder, lister FROM listed),
reach (a, b) AS (
    FROM pairs UNION SELECT reach.a, pairs.b FROM reach JOIN pairs ON pairs.a = reach.b
)
SELECT
    a AS person_id,
    min(b) AS network_id,
    count(*) AS network_size,
    (SELECT count(*) FROM pairs WHERE pairs.a = reach.a) AS direct_contacts
FROM reach
GROUP BY a
