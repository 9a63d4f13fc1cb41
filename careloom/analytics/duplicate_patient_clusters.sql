-- Everyone whom each person can reach over shared keys.
-- uses: patient_demographics
WITH RECURSIVE holdings AS (
    SELECT DISTINCT
        person_id,
        kind,
        translate(form, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS form
    FROM (
        SELECT PatientPK AS person_id, 'match key' AS kind, Pkv AS form FROM patient_demographics
        UNION ALL
        SELECT patient_id, identifier_type::TEXT, regexp_replace(identifier, '[- ]', '', 'g')
        FROM patient_identifier
        WHERE voided = 0 AND regexp_matches(identifier, '[^-0 ]')
    )
    WHERE person_id IN (SELECT person_id FROM person WHERE voided = 0)
),
pairs AS (
    SELECT DISTINCT one.person_id AS a, other.person_id AS b
    FROM holdings one
    JOIN holdings other USING (kind, form)
    WHERE a <> b
),
reach (a, b) AS (
    FROM pairs UNION SELECT reach.a, pairs.b FROM reach JOIN pairs ON pairs.a = reach.b
)
SELECT a AS person_id, min(b) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY a
