-- The TB tests of each encounter and their results with the best rank.
-- uses: unpack_observations
SELECT
    encounter_id,
    person_id,
    arg_min(label, rank) FILTER (WHERE concept_id = 12) AS ChestXrayResults,
    arg_min(label, rank) FILTER (WHERE concept_id = 307) AS SputumSmearResults,
    arg_min(label, rank) FILTER (WHERE concept_id = 8070) AS GeneExpertResults,
    concat(
        max('Gene Expert | ') FILTER (WHERE concept_id = 10304),
        max('Sputum Smear | ') FILTER (WHERE concept_id = 307),
        max('Chest Xray ') FILTER (WHERE concept_id = 12)
    ) AS ICFActionTaken,
    concat(
        'Chest XRay :' || ChestXrayResults,
        'Sputum Smear :' || SputumSmearResults,
        'Gene Expert :' || GeneExpertResults
    ) AS TestResult
FROM unpack_observations
LEFT JOIN (
    VALUES
        (12, 1, '1115', 'NORMAL'),
        (12, 2, '1136', 'PULMONARY EFFUSION'),
        (12, 3, '1137', 'MILIARY CHANGES'),
        (12, 4, '5158', 'EVIDENCE OF CARDIAC ENLARGEMENT'),
        (12, 5, '6049', 'INFILTRATE'),
        (12, 6, '6050', 'DIFFUSE NON-MILIARY CHANGES'),
        (12, 7, '6052', 'CAVITARY LESION'),
        (12, 8, '1116', 'ABNORMAL'),
        (12, 9, '1118', 'NOT DONE'),
        (12, 10, '10765', 'ABNORMAL CHEST X-RAY'),
        (307, 1, '1304', 'POOR SAMPLE QUALITY'),
        (307, 2, '664', 'NEGATIVE'),
        (307, 3, '703', 'POSITIVE'),
        (307, 4, '2303', '3+'),
        (307, 5, '2302', '2+'),
        (307, 6, '2301', '1+'),
        (307, 7, '1138', 'INDETERMINATE'),
        (307, 8, '1116', 'ABNORMAL'),
        (307, 9, '1118', 'NOT DONE'),
        (307, 10, '9047', 'SCANTY'),
        (8070, 1, '703', 'POSITIVE'),
        (8070, 2, '664', 'NEGATIVE'),
        (8070, 3, '1304', 'POOR SAMPLE QUALITY'),
        (8070, 4, '1138', 'INDETERMINATE')
) AS results (concept_id, rank, value, label) USING (concept_id, value)
WHERE concept_id IN (12, 307, 8070, 10304)
GROUP BY encounter_id, person_id
