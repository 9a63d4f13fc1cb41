-- The selected sites' depression screenings.
-- uses: depression_extract, selected_sites
SELECT
    PatientPK, SiteCode, PatientID, FacilityName, VisitID, VisitDate,
    MAP {
        0: 'Not at all', 1: 'Several days', 2: 'More than half', 3: 'Nearly everyday'
    }[COLUMNS('(PHQ9_[1-9])')] AS '\1',
    CASE
        WHEN PHQ9Score < 0 THEN NULL
        WHEN PHQ9Score < 5 THEN 'Depression unlikely'
        WHEN PHQ9Score < 10 THEN 'Mild depression'
        WHEN PHQ9Score < 15 THEN 'Moderate depression'
        WHEN PHQ9Score < 20 THEN 'Moderate severe depression'
        WHEN PHQ9Score < 28 THEN 'Severe depression'
    END AS DepressionAssesmentScore,
    PHQ9Rating AS PHQ_9_rating
FROM depression_extract
WHERE SiteCode IN (FROM selected_sites)
