-- One row per person, with Soundex spelt out because DuckDB has none.
-- uses: person_numbers, concept_labels
WITH chosen_names AS (
    SELECT person_id, n.given_name, n.family_name
    FROM (SELECT person_id, unnest(names) AS n FROM person)
    WHERE n.voided = 0
    QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY n.given_name, n.family_name) = 1
),
chosen_addresses AS (
    SELECT person_id, a.address1, a.address2
    FROM (SELECT person_id, unnest(addresses) AS a FROM person)
    WHERE a.voided = 0
    QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY a.address1, a.address2) = 1
),
chosen_attributes AS (
    SELECT
        person_id,
        nullif(min(if(a.person_attribute_type_id = 42, a.value, NULL)), '5622') AS work,
        nullif(min(if(a.person_attribute_type_id = 73, a.value, NULL)), '5622') AS schooling
    FROM (SELECT person_id, unnest(attributes) AS a FROM person)
    WHERE a.voided = 0
    GROUP BY person_id
),
sounds AS (
    SELECT
        word,
        translate(
            upper(regexp_replace(word, '[^A-Za-z]', 'A', 'g')),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
            '0123012_02245501262301_202'
        ) AS digits,
        regexp_extract_all(digits[1] || replace(digits[2:], '_', ''), '_|0+|1+|2+|3+|4+|5+|6+')
            AS runs,
        replace(coalesce(array_to_string([run[1] FOR run IN runs[2:]], ''), ''), '0', '') AS tail,
        if(regexp_matches(word, '^[A-Za-z]'), upper(word[1]) || left(tail || '000', 3), word)
            AS sound
    FROM (SELECT given_name AS word FROM chosen_names UNION SELECT family_name FROM chosen_names)
)
SELECT
    person_id AS PatientPK,
    if(voided = 0, gender || given_name || given.sound || family.sound || year(birthdate), NULL)
        AS Pkv,
    if(voided = 0, gender, NULL) AS Gender,
    if(voided = 0, birthdate::TIMESTAMP, NULL) AS DOB,
    clinic_number AS PatientID,
    infant_number AS PatientHEI_ID,
    mnch_number AS PatientMNCH_ID,
    (SELECT label FROM concept_labels WHERE code = work) AS Occupation,
    (SELECT label FROM concept_labels WHERE code = schooling) AS EducationLevel,
    address1 AS PatientResidentCounty,
    address2 AS PatientResidentSubCounty
FROM person
LEFT JOIN chosen_names USING (person_id)
LEFT JOIN chosen_addresses USING (person_id)
LEFT JOIN chosen_attributes USING (person_id)
LEFT JOIN person_numbers USING (person_id)
LEFT JOIN sounds given ON given.word = given_name
LEFT JOIN sounds family ON family.word = family_name
