-- The chest and genitourinary answers with the best rank.
-- uses: unpack_observations
SELECT
    encounter_id,
    person_id,
    arg_min(label, rank) FILTER (WHERE concept_id = 1123) AS Chest,
    arg_min(label, rank) FILTER (WHERE concept_id = 1126) AS Genitourinary
FROM unpack_observations
JOIN (
    VALUES
        (1123, 1, '639', 'RIGHT LOWER LOBE'),
        (1123, 2, '1115', 'NORMAL'),
        (1123, 3, '1116', 'ABNORMAL'),
        (1123, 4, '5115', 'DIMINISHED BREATH SOUNDS'),
        (1123, 5, '5116', 'BRONCHIAL BREATH SOUNDS'),
        (1123, 6, '5127', 'CREPITATIONS'),
        (1123, 7, '5134', 'LEFT LOWER LOBE'),
        (1123, 8, '5138', 'DULLNESS TO PERCUSSION'),
        (1123, 9, '5139', 'LEFT'),
        (1123, 10, '5141', 'RIGHT'),
        (1123, 11, '5181', 'RHONCHI'),
        (1123, 12, '5209', 'WHEEZE'),
        (1123, 13, '5622', 'OTHER'),
        (1123, 14, '1107', 'NONE'),
        (1123, 15, '2398', 'PERIHILAR'),
        (1123, 16, '2399', 'BILATERAL'),
        (1123, 17, '576', 'DIFFUSE (576)'),
        (1123, 18, '5119', 'RIGHT UPPER LOBE (5119)'),
        (1123, 19, '5132', 'LEFT UPPER LOBE'),
        (1126, 1, '1115', 'NORMAL'),
        (1126, 2, '1116', 'ABNORMAL'),
        (1126, 3, '1118', 'NOT DONE'),
        (1126, 4, '2186', 'SIGN OF SEXUAL ABUSE'),
        (1126, 5, '864', 'GENITAL SORES'),
        (1126, 6, '6334', 'FEMALE GENITAL MUTILATION'),
        (1126, 7, '1447', 'GENITAL WARTS'),
        (1126, 8, '5993', 'VAGINAL DISCHARGE'),
        (1126, 9, '8998', 'RUPTURE OF MEMBRANES'),
        (1126, 10, '1489', 'VAGINAL BLEEDING'),
        (1126, 11, '8417', 'POLYURIA'),
        (1126, 12, '6261', 'SIGNS OF LABOR')
) AS findings (concept_id, rank, value, label) USING (concept_id, value)
GROUP BY encounter_id, person_id
