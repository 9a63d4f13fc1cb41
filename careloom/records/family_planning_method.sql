-- The family planning answer with the best rank.
-- uses: unpack_observations
SELECT encounter_id, person_id, arg_min(label, rank) AS FamilyPlanningMethod
FROM unpack_observations
JOIN (
    VALUES
        (1, '5279', 'INJECTABLE CONTRACEPTIVES'),
        (2, '5278', 'DIAPHRAGM'),
        (3, '5275', 'INTRAUTERINE DEVICE'),
        (4, '5276', 'FEMALE STERILIZATION'),
        (5, '190', 'CONDOMS'),
        (6, '780', 'ORAL CONTRACEPTION'),
        (7, '5277', 'NATURAL FAMILY PLANNING'),
        (8, '907', 'MEDROXYPROGESTERONE ACETATE'),
        (9, '6220', 'CONTRACEPTIVE IMPLANT'),
        (10, '6218', 'COMBINED HORMONE ORAL CONTRACEPTIVE PILL'),
        (11, '6219', 'ABSTINENCE'),
        (12, '6217', 'PROGESTIN PILLS'),
        (13, '6700', 'TUBAL LIGATION'),
        (14, '6701', 'VASECTOMY'),
        (15, '5841', 'HERBAL TRADITIONAL MEDICATIONS'),
        (16, '6717', 'FEMALE CONDOMS'),
        (17, '6718', 'MALE CONDOMS'),
        (18, '6725', 'EMERGENCY CONTRACEPTIVE PILLS'),
        (19, '8134', 'CONTRACEPTIVE SPONGE'),
        (20, '5274', 'FAMILY PLANNING VIA ORAL CONTRACEPTIVE PILLS'),
        (21, '8300', 'LACTATIONAL AMENORRHEA METHOD'),
        (22, '9510', '3-YEAR CONTRACEPTIVE IMPLANT'),
        (23, '9511', '5-YEAR CONTRACEPTIVE IMPLANT'),
        (24, '9734', 'COPPER INTRAUTERINE DEVICE'),
        (25, '9735', 'HORMONAL INTRAUTERINE DEVICE'),
        (26, '10956', 'CONTRACEPTION METHOD UNDECIDED'),
        (27, '10817', 'NORPLANT (IMPLANTABLE CONTRACEPTIVE')
) AS methods (rank, value, label) USING (value)
WHERE concept_id = 374
    OR concept_id = 7240 AND value NOT IN ('8134', '5274', '8300', '10956', '10817')
GROUP BY encounter_id, person_id
