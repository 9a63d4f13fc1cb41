-- The selected sites' TB screening and prevention.
-- uses: ipt_extract, selected_sites
SELECT
    PatientPK AS patientPK,
    SiteCode AS siteCode,
    PatientID AS patientID,
    FacilityName AS facilityName,
    VisitID AS visitID,
    VisitDate AS visitDate,
    MAP {1: 'YES', 0: 'NO'}[OnTBDrugs] AS onTBDrugs,
    MAP {1: 'YES', 0: 'NO'}[OnIPT] AS onIPT,
    MAP {1: 'YES', 0: 'NO'}[EverOnIPT] AS everOnIPT,
    MAP {1: 'YES', 0: 'NO'}[Cough] AS cough,
    MAP {1: 'YES', 0: 'NO'}[Fever] AS fever,
    MAP {1: 'YES', 0: 'NO'}[NoticeableWeightLoss] AS noticeableWeightLoss,
    MAP {1: 'YES', 0: 'NO'}[NightSweats] AS nightSweats,
    ICFActionTaken AS icfActionTaken,
    TestResult AS testResult,
    MAP {1: 'YES', 0: 'NO'}[EvaluatedForIPT] AS evaluatedForIPT,
    TBRxStartDate AS tbRxStartDate,
    TBScreening AS tbScreening,
    MAP {'yes': 'YES', 'no': 'NO'}[StartIPT] AS startIPT
FROM ipt_extract
WHERE SiteCode IN (FROM selected_sites)
