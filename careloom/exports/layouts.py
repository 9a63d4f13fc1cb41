"""Output columns of each export, in the exact order, spelling and case the upload requires."""

from careloom.operators.shaping import layout, names

# Columns required by the upload but absent from every extract. They are written as null.
PLACEHOLDER_COLUMNS = layout("""
    SatelliteName string, KeyPopulationType string, GestationAge int, PatientARTProfile string,
    ReasonForDeath string, SpecificDeathReason string, DeathDate timestamp_ntz,
    AdmissionStatus string, Status string, StatusDate timestamp_ntz
""")

PATIENTS = names("""
    Pkv, PatientPK, SiteCode, PatientID, FacilityID, Emr, Project, FacilityName, SatelliteName,
    Gender, DOB, RegistrationDate, RegistrationAtCCC, RegistrationAtPMTCT, RegistrationAtTBClinic,
    PatientSource, Region, District, Village, ContactRelation, LastVisit, MaritalStatus,
    EducationLevel, DateConfirmedHIVPositive, PreviousARTExposure, PreviousARTStartDate,
    StatusAtCCC, StatusAtPMTCT, StatusAtTBClinic, Inschool, KeyPopulationType, Orphan,
    PatientResidentCounty, PatientResidentLocation, PatientResidentSubCounty,
    PatientResidentSubLocation, PatientResidentVillage, PatientResidentWard, PatientType,
    PopulationType, TransferInDate, Occupation
""")

VISITS = names("""
    PatientPK, SiteCode, PatientID, FacilityID, Emr, Project, FacilityName, VisitID, VisitDate,
    Service, VisitType, VisitBy, Height, Weight, Temp, PulseRate, RespiratoryRate,
    OxygenSaturation, Muac, BP, NutritionalStatus, PopulationType, KeyPopulationType, WHOStage,
    WABStage, EverHadMenses, LMP, Pregnant, Breastfeeding, EDD, Menopausal, FamilyPlanningMethod,
    NoFPReason, OI, OIDate, SystemExamination, Adherence, AdherenceCategory, CurrentRegimen, PwP,
    GestationAge, StabilityAssessment, HCWConcern, NextAppointmentDate, TCAReason,
    DifferentiatedCare, SubstitutionFirstlineRegimenDate, SubstitutionFirstlineRegimenReason,
    SubstitutionSecondlineRegimenDate, SubstitutionSecondlineRegimenReason,
    SecondlineRegimenChangeDate, SecondlineRegimenChangeReason, ProphylaxisUsed, CTXAdherence,
    ClinicalNotes
""")

ART = names("""
    PatientPK, PatientID, FacilityID, SiteCode, Emr, Project, FacilityName, DOB, AgeEnrollment,
    AgeARTStart, AgeLastVisit, RegistrationDate, PatientSource, Gender, StartARTDate,
    PreviousARTStartDate, PreviousARTRegimen, StartARTAtThisFacility, StartRegimen,
    StartRegimenLine, LastARTDate, LastRegimen, LastRegimenLine, Duration, PatientARTProfile,
    ExpectedReturn, Provider, LastVisit, ExitReason, ExitDate
""")

EXITS = names("""
    PatientPK, SiteCode, PatientID, FacilityID, Emr, Project, FacilityName, ExitDescription,
    ExitDate, ExitReason, ReasonForDeath, SpecificDeathReason, ReEnrollmentDate,
    EffectiveDiscontinuationDate, DeathDate, TOVerified, TOVerifiedDate
""")

PHARMACY = names("""
    PatientPK, PatientID, FacilityID, SiteCode, Emr, Project, VisitID, Drug, Provider,
    DispenseDate, Duration, ExpectedReturn, TreatmentType, RegimenLine, PeriodTaken,
    ProphylaxisType, RegimenChangedSwitched, RegimenChangeSwitchReason, StopRegimenReason,
    StopRegimenDate
""")

LABS = names("""
    PatientPK, PatientID, FacilityID, SiteCode, Emr, Project, FacilityName, SatelliteName, VisitID,
    OrderedbyDate, ReportedbyDate, TestName, EnrollmentTest, TestResult, Reason, DateSampleTaken,
    SampleType, ObsID
""")

BASELINES = names("""
    PatientPK, PatientID, FacilityID, SiteCode, EMR, Project, bCD4, bCD4Date, bWAB, bWABDate, bWHO,
    bWHODate, eWAB, eWABDate, eCD4, eCD4Date, eWHO, eWHODate, lastWHO, lastWHODate, lastCD4,
    lastCD4Date, lastWAB, lastWABDate, m12CD4, m12CD4Date, m6CD4, m6CD4Date
""")

ADVERSE_EVENTS = names("""
    PatientPK, PatientID, FacilityID, SiteCode, EMR, Project, AdverseEvent, AdverseEventStartDate,
    AdverseEventEndDate, Severity, VisitDate, AdverseEventActionTaken, AdverseEventClinicalOutcome,
    AdverseEventIsPregnant, AdverseEventCause, AdverseEventRegimen
""")

INDICATORS = names("SiteCode, INDICATOR, INDICATOR_VALUE, INDICATOR_DATE")

IPT = names("""
    patientPK, siteCode, patientID, facilityId, facilityName, visitID, visitDate, onTBDrugs, onIPT,
    everOnIPT, cough, fever, noticeableWeightLoss, nightSweats, lethargy, icfActionTaken,
    testResult, tbClinicalDiagnosis, contactsInvited, evaluatedForIPT, startAntiTBs, tbRxStartDate,
    tbScreening, iptClientWorkUp, startIPT, indicationForIPT
""")

COVID = names("""
    PatientPK, SiteCode, PatientID, Emr, Project, FacilityName, FacilityId, VisitID,
    Covid19AssessmentDate, ReceivedCOVID19Vaccine, DateGivenFirstDose,
    FirstDoseVaccineAdministered, DateGivenSecondDose, SecondDoseVaccineAdministered,
    VaccinationStatus, VaccineVerification, VaccineVerificationSecondDose, BoosterGiven,
    BoosterVaccine, BoosterDose, BoosterDoseDate, Sequence, COVID19TestResult, BoosterDoseVerified,
    COVID19TestDate, PatientStatus, AdmissionStatus, AdmissionUnit, MissedAppointmentDueToCOVID19,
    COVID19PositiveSinceLasVisit, COVID19TestDateSinceLastVisit, PatientStatusSinceLastVisit,
    AdmissionStatusSinceLastVisit, AdmissionStartDate, AdmissionEndDate,
    AdmissionUnitSinceLastVisit, SupplementalOxygenReceived, PatientVentilated,
    EverCOVID19Positive, TracingFinalOutcome, CauseOfDeath
""")

DEPRESSION = names("""
    PatientPK, SiteCode, PatientID, FacilityId, FacilityName, Emr, Project, VisitID, VisitDate,
    PHQ9_1, PHQ9_2, PHQ9_3, PHQ9_4, PHQ9_5, PHQ9_6, PHQ9_7, PHQ9_8, PHQ9_9,
    DepressionAssesmentScore, PHQ_9_rating, Date_Created, Date_Last_Modified, StatusDate, Status
""")

VIOLENCE = names("""
    patientPK, siteCode, patientID, FacilityName, Emr, Project, visitID, visitDate, ipv,
    physicalIPV, emotionalIPV, sexualIPV, ipvRelationship, DateCreated
""")

ALCOHOL = names("""
    PatientPK, SiteCode, PatientID, FacilityId, FacilityName, VisitID, VisitDate, DrinkingAlcohol,
    Smoking, DrugUse, Status, StatusDate
""")

ALLERGIES = names("""
    PatientPK, SiteCode, PatientID, FacilityId, Emr, Project, FacilityName, VisitID, VisitDate,
    ChronicIllness, ChronicOnsetDate, knownAllergies, AllergyCausativeAgent, AllergicReaction,
    AllergySeverity, AllergyOnsetDate, Skin, Status, StatusDate, Eyes, ENT, Chest, CVS, Abdomen,
    CNS, Genitourinary, Date_Created, Date_Last_Modified
""")

TRACING = names("""
    PatientPK, SiteCode, PatientID, Emr, Project, FacilityName, FacilityId, VisitID, VisitDate,
    EncounterId, TracingType, TracingOutcome, AttemptNumber, IsFinalTrace, TrueStatus,
    CauseOfDeath, Comments, BookingDate
""")

ADHERENCE = names("""
    patientPK, siteCode, PatientID, facilityId, facilityName, visitID, visitDate, sessionNumber,
    dateOfFirstSession, pillCountAdherence, mmaS4_1, mmaS4_2, mmaS4_3, mmaS4_4, mmsA8_1, mmsA8_2,
    mmsA8_3, mmsA8_4, mmsaScore, eacRecievedVL, eacvl, eacvlConcerns, eacvlThoughts, eacWayForward,
    eacCognitiveBarrier, eacBehaviouralBarrier_1, eacBehaviouralBarrier_2, eacBehaviouralBarrier_3,
    eacBehaviouralBarrier_4, eacBehaviouralBarrier_5, eacEmotionalBarriers_1,
    eacEmotionalBarriers_2, eacEconBarrier_1, eacEconBarrier_2, eacEconBarrier_3, eacEconBarrier4,
    eacEconBarrier_5, eacEconBarrier_6, eacEconBarrier_7, eacEconBarrier_8, eacReviewImprovement,
    eacReviewMissedDoses, eacReviewStrategy, eacReferral, eacReferralApp, eacReferralExperience,
    eacHomevisit, eacAdherencePlan, eacFollowupDate
""")

CONTACTS = names("""
    PatientPK, SiteCode, FacilityId, PatientID, FacilityName, Emr, Project, PartnerPersonID,
    ContactAge, ContactSex, ContactMaritalStatus, RelationshipWithPatient, ScreenedForIpv,
    IpvScreening, IpvScreeningOutcome, CurrentlyLivingWithIndexClient, KnowledgeOfHivStatus,
    PnsApproach, Date_Created, Date_Last_Modified, Status, VisitID, ObsGroupID
""")

VULNERABLE_CHILDREN = names("""
    patientPK, siteCode, patientID, facilityId, facilityName, visitID, visitDate,
    ovcEnrollmentDate, relationshipToClient, enrolleInCPIMS, cpimsUniqueIdentifier,
    partnerOfferingOVCServices, ovcExitReason, exitDate
""")

OTZ = names("""
    patientPK, siteCode, patientID, facilityId, facilityName, visitID, visitDate,
    otzEnrollmentDate, transferInStatus, modulesPreviouslyCovered, modulesCompletedToday,
    supportGroupInvolvement, remarks, transitionAttritionReason, outcomeDate
""")
