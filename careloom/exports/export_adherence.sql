-- The selected sites' adherence counselling.
-- uses: adherence_extract, selected_sites
SELECT
    PatientPK AS patientPK,
    SiteCode AS siteCode,
    PatientID,
    FacilityName AS facilityName,
    VisitID AS visitID,
    VisitDate AS visitDate,
    SessionNumber AS sessionNumber,
    FirstSessionDate AS dateOfFirstSession,
    MAP {1: 'YES', 0: 'NO'}[MMAS4_1] AS mmaS4_1,
    MAP {1: 'YES', 0: 'NO'}[MMAS4_2] AS mmaS4_2,
    MAP {1: 'YES', 0: 'NO'}[MMAS4_3] AS mmaS4_3,
    MAP {1: 'YES', 0: 'NO'}[MMAS4_4] AS mmaS4_4,
    MAP {1: 'YES', 0: 'NO'}[MMSA8_1] AS mmsA8_1,
    MAP {1: 'YES', 0: 'NO'}[MMSA4_2] AS mmsA8_2,
    MAP {1: 'YES', 0: 'NO'}[MMSA4_3] AS mmsA8_3,
    CASE MMSA4_4
        WHEN 0 THEN 'Never/Rarely'
        WHEN 0.25 THEN 'Once in a while'
        WHEN 0.5 THEN 'Sometimes'
        WHEN 0.75 THEN 'Usually'
        WHEN 1 THEN 'All the time'
    END AS mmsA8_4,
    CASE
        WHEN MMSAScore BETWEEN 0 AND 0.25 THEN 'Good'
        WHEN MMSAScore BETWEEN 0.5 AND 2 THEN 'Inadequate'
        WHEN MMSAScore BETWEEN 3 AND 8 THEN 'Poor'
        ELSE 'Unknown'
    END AS mmsaScore,
    EACCognitiveBarrier AS eacCognitiveBarrier,
    EACEmotionalBarriers_1 AS eacEmotionalBarriers_1,
    EACEconBarrier_2 AS eacEconBarrier_2,
    EACReviewStrategy AS eacReviewStrategy,
    EACAdherencePlan AS eacAdherencePlan
FROM adherence_extract
WHERE SiteCode IN (FROM selected_sites)
