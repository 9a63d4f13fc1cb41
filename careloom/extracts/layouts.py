"""Target schemas for each extract, matching the warehouse's column order and names, typos included.

A trailing question mark denotes a placeholder column: the clinics collect no data for it, so it is
published as null. Every other column must be computed.
"""

from careloom.operators.shaping import layout

PATIENTS = layout("""
    Pkv string, PatientPK bigint, SiteCode int, PatientID string, FacilityID int, Emr string,
    Project string, FacilityName string, Gender string, DOB timestamp_ntz,
    RegistrationDate timestamp_ntz, RegistrationAtCCC timestamp_ntz,
    RegistrationAtPMTCT timestamp_ntz?, RegistrationAtTBClinic timestamp_ntz?,
    PatientSource string?, Region string, District string?, Village string?,
    ContactRelation string?, LastVisit timestamp_ntz, MaritalStatus string?, EducationLevel string?,
    DateConfirmedHIVPositive timestamp_ntz, PreviousARTExposure string?,
    PreviousARTStartDate timestamp_ntz?, StatusAtCCC string, StatusAtPMTCT string?,
    StatusAtTBClinic string?, Inschool string?, arv_first_regimen_start_date date, rtc_date date,
    arv_first_regimen string, arv_start_date date, cur_arv_meds string, cur_arv_line_strict int,
    cur_arv_line int, KeyPopulationType string?, Orphan string?, PatientResidentCounty string?,
    PatientResidentLocation string?, PatientResidentSubCounty string?,
    PatientResidentSubLocation string?, PatientResidentVillage string?, PatientResidentWard string?,
    PatientType string?, PopulationType string, TransferInDate timestamp_ntz?, Occupation string,
    DateCreated timestamp_ntz
""")

VISITS = layout("""
    PatientPK bigint, SiteCode int, PatientID string, FacilityID int, Emr string, Project string,
    FacilityName string, VisitID bigint, VisitDate timestamp_ntz, Service string, VisitType string,
    VisitBy string, Height int, Weight int, Temp int, PulseRate int, RespiratoryRate int,
    OxygenSaturation int, MUAC int, BP string, NutritionStatus string?, WHOStage int, WABStage int?,
    EverHadMenses string?, LMP timestamp_ntz, Pregnant int, Breastfeeding int, EDD timestamp_ntz,
    Menopausal int, FamilyPlanningMethod string, NoFPReason string?, OI string,
    OIDate timestamp_ntz, SystemExamination string?, Adherence string, AdherenceCategory string,
    CurrentRegimen string, PwP string?, StabilityAssessment string?, HCWConcern string?,
    NextAppointmentDate timestamp_ntz, TCAReason string?, DifferentiatedCare string?,
    SubstitutionFirstlineRegimenDate timestamp_ntz?, SubstitutionFirstlineRegimenReason string?,
    SubstitutionSecondlineRegimenDate timestamp_ntz?, SubstitutionSecondlineRegimenReason string?,
    SecondlineRegimenChangeDate timestamp_ntz?, SecondlineRegimenChangeReason string?,
    ProphylaxisUsed string?, CTXAdherence string?, ClinicalNotes string, DateCreated timestamp_ntz
""")

ART = layout("""
    PatientPK bigint, SiteCode int, PatientID string, FacilityID int, Emr string, Project string,
    FacilityName string, DOB timestamp_ntz, AgeEnrollment int, AgeARTStart int, AgeLastVisit int,
    RegistrationDate timestamp_ntz, PatientSource string?, Gender string,
    StartARTDate timestamp_ntz, PreviousARTStartDate timestamp_ntz, PreviousARTRegimen string,
    StartARTAtThisFacility string, StartRegimen string, StartRegimenLine string,
    StartRegimenLineCategory string, LastARTDate timestamp_ntz, LastRegimen string,
    LastRegimenLine string, Duration int, ExpectedReturn timestamp_ntz, Provider string,
    LastVisit timestamp_ntz, ExitReason string, ExitDate timestamp_ntz, DateCreated timestamp_ntz
""")

EXITS = layout("""
    PatientPK bigint, PatientID string, FacilityId int, SiteCode int, Emr string, Project string,
    FacilityName string, ExitDescription string, ExitDate timestamp_ntz, ExitReason string,
    TOVerified int?, TOVerifiedDate timestamp_ntz?, ReEnrollmentDate timestamp_ntz?,
    EffectiveDiscontinuationDate timestamp_ntz, DateCreated timestamp_ntz
""")

PHARMACY = layout("""
    PatientPK bigint, SiteCode int, PatientID string, FacilityID int, Emr string, Project string,
    FacilityName string, VisitID bigint, Drug string, Provider string, DispenseDate timestamp_ntz,
    Duration int, ExpectedReturn timestamp_ntz, TreatmentType string, RegimenLine string?,
    PeriodTaken string?, ProphylaxisType string?, RegimenChangedSwitched string?,
    RegimenChangeSwitchReason string?, StopRegimenReason string?, StopRegimenDate timestamp_ntz?,
    DateCreated timestamp_ntz
""")

# ``ObsID`` is added to the warehouse schema because a visit can have multiple results.
LABS = layout("""
    PatientPK bigint, SiteCode int, PatientID string, FacilityID int, Emr string, Project string,
    FacilityName string, SatelliteName string?, VisitID bigint, OrderedbyDate timestamp_ntz,
    ReportedbyDate timestamp_ntz, TestName string, EnrollmentTest string?, TestResult int,
    LabReason string, DateSampleTaken timestamp_ntz, SampleType string?, DateCreated timestamp_ntz,
    ObsID bigint
""")

BASELINES = layout("""
    PatientPK bigint, SiteCode int, PatientID string, FacilityID int, EMR string, Project string,
    bCD4 int, bCD4Date timestamp_ntz, bWAB int?, bWABDate timestamp_ntz?, bWHO int,
    bWHODate timestamp_ntz, eWAB int?, eWABDate timestamp_ntz?, eCD4 int, eCD4Date timestamp_ntz,
    eWHO int, eWHODate timestamp_ntz, lastWHO int, lastWHODate timestamp_ntz, lastCD4 int,
    lastCD4Date timestamp_ntz, lastWAB int?, lastWABDate timestamp_ntz?, m12CD4 int,
    m12CD4Date timestamp_ntz, m6CD4 int, m6CD4Date timestamp_ntz, DateCreated timestamp_ntz
""")

IPT = layout("""
    PatientPK bigint, PatientPKHash string, TPTDiscontinuation string, SiteCode int,
    PatientID string, PatientIDHash string, FacilityID int, Emr string, Project string,
    FacilityName string, VisitID bigint, VisitDate timestamp_ntz, OnTBDrugs int, OnIPT int,
    EverOnIPT int, Cough int, Fever int, NoticeableWeightLoss int, NightSweats int, Lethargy int?,
    ICFActionTaken string, ChestXrayResults string, SputumSmearResults string,
    GeneExpertResults string, TestResult string, TBClinicalDiagnosis string?,
    ContactsInvited string?, EvaluatedForIPT int, StartAntiTBs int, TBRxStartDate timestamp_ntz,
    TBScreening string, IPTClientWorkUp string?, StartIPT string, IndicationForIPT string?,
    DateCreated timestamp_ntz, DateOfDiscontinuation timestamp_ntz, Date_Last_Modified timestamp_ntz
""")

COVID = layout("""
    PatientPK bigint, SiteCode int, PatientID string, Emr string, Project string,
    FacilityName string, FacilityID int, VisitID bigint, Covid19AssessmentDate timestamp_ntz,
    NextCovidAssessmentDate timestamp_ntz, ReceivedCOVID19Vaccine string,
    DateGivenFirstDose timestamp_ntz, FirstDoseVaccineAdministered string,
    DateGivenSecondDose timestamp_ntz, SecondDoseVaccineAdministered string,
    VaccinationStatus string, VaccineVerification string, VaccineVerificationSecondDose string,
    BoosterGiven string, BoosterVaccine string, BoosterDoseDate timestamp_ntz, BoosterDose int,
    BoosterDoseVerified string, Sequence string?, COVID19TestResult string,
    COVID19TestDate timestamp_ntz, PatientStatus string?, HospitalAdmission string,
    AdmissionUnit string, MissedAppointmentDueToCOVID19 string?,
    COVID19PositiveSinceLasVisit string?, COVID19TestDateSinceLastVisit string?,
    PatientStatusSinceLastVisit string?, AdmissionStatusSinceLastVisit string?,
    AdmissionStartDate timestamp_ntz?, AdmissionEndDate timestamp_ntz?,
    AdmissionUnitSinceLastVisit string?, SupplementalOxygenReceived string,
    PatientVentilated string?, EverCOVID19Positive string?, TracingFinalOutcome string?,
    CauseOfDeath string?, DateCreated timestamp_ntz
""")

TRACING = layout("""
    PatientPK bigint, SiteCode int, PatientID string, Emr string, Project string,
    FacilityName string, VisitID bigint, VisitDate timestamp_ntz, EncounterId bigint,
    TracingType string, TracingOutcome string, AttemptNumber int, IsFinalTrace int?,
    TrueStatus string?, ReasonForMissedAppointment string, CauseOfDeath string, Comments string,
    BookingDate timestamp_ntz, DateCreated timestamp_ntz
""")

DEPRESSION = layout("""
    PatientPK bigint, SiteCode int, PatientID string, FacilityID int, FacilityName string,
    Emr string, Project string, VisitID bigint, VisitDate timestamp_ntz, PHQ9_1 int, PHQ9_2 int,
    PHQ9_3 int, PHQ9_4 int, PHQ9_5 int, PHQ9_6 int, PHQ9_7 int, PHQ9_8 int, PHQ9_9 int,
    PHQ9Score int, PHQ9Rating int, DateCreated timestamp_ntz
""")

ADHERENCE = layout("""
    PatientPK bigint, SiteCode int, PatientID string, Emr string, FacilityID int, Project string,
    FacilityName string, VisitID bigint, VisitDate timestamp_ntz, SessionNumber int,
    FirstSessionDate timestamp_ntz, PillCountAdherence int?, MMAS4_1 int, MMAS4_2 int, MMAS4_3 int,
    MMAS4_4 int, MMSA8_1 int, MMSA4_2 int, MMSA4_3 int, MMSA4_4 double, MMSAScore double,
    EACRecievedVL int?, EACVL string?, EACVLConcerns string?, EACVLThoughts string?,
    EACWayForward string?, EACCognitiveBarrier string, EACBehaviouralBarrier_1 string?,
    EACBehaviouralBarrier_2 string, EACBehaviouralBarrier_3 string, EACBehaviouralBarrier_4 string,
    EACBehaviouralBarrier_5 string, EACEmotionalBarriers_1 string, EACEmotionalBarriers_2 string,
    EACEconBarrier_1 int?, EACEconBarrier_2 string, EACEconBarrier_3 string, EACEconBarrier_4 int?,
    EACEconBarrier_5 int?, EACEconBarrier_6 int?, EACEconBarrier_7 int?, EACEconBarrier_8 int?,
    EACReviewImprovement string?, EACReviewMissedDoses string?, EACReviewStrategy string,
    EACReferral int?, EACReferralApp int?, EACReferralExperience string?, EACHomevisit int?,
    EACAdherencePlan string, EACFollowupDate string?, DateCreated timestamp_ntz
""")

VIOLENCE = layout("""
    PatientPK bigint, SiteCode int, PatientID string, Emr string, Project string,
    FacilityName string, VisitID bigint, VisitDate timestamp_ntz, IPV int, PhysicalIPV int,
    EmotionalIPV int, SexualIPV int, IPVRelationship int, DateCreated timestamp_ntz
""")

ALCOHOL = layout("""
    PatientPK bigint, SiteCode int, PatientID string, Emr string, Project string,
    FacilityName string, VisitID bigint, VisitDate timestamp_ntz, DrinkAlcohol int, Smoking int?,
    DrugUse int?, DateCreated timestamp_ntz
""")

ALLERGIES = layout("""
    PatientPK bigint, SiteCode int, PatientID string, FacilityID int, Emr string, Project string,
    FacilityName string, VisitID bigint, VisitDate timestamp_ntz, ChronicIllness string,
    ChronicOnsetDate timestamp_ntz?, knownAllergies int, AllergyCausativeAgent string,
    AllergicReaction string, AllergySeverity string?, AllergyOnsetDate timestamp_ntz?, Skin string,
    Eyes string?, ENT string, Chest string, CVS string, Abdomen string, CNS string,
    Genitourinary string, DateCreated timestamp_ntz
""")

# ``ObsGroupID`` is added to the warehouse schema because a visit can list multiple contacts.
CONTACTS = layout("""
    PatientPK bigint, SiteCode int, PatientID string, Emr string, Project string,
    FacilityName string, VisitID bigint, VisitDate timestamp_ntz, PartnerPersonID string,
    ContactAge int, ContactSex int, ContactMaritalStatus int, RelationshipWithPatient int,
    ScreenedForIpv int, IpvScreening int, IpvScreeningOutcome int,
    CurrentlyLivingWithIndexClient int, KnowledgeOfHivStatus int, PnsApproach int,
    DateCreated timestamp_ntz, ObsGroupID bigint
""")

VULNERABLE_CHILDREN = layout("""
    PatientPK bigint, SiteCode int, PatientID string, Emr string, Project string,
    FacilityName string, VisitID bigint, VisitDate timestamp_ntz, OVCEnrollmentDate timestamp_ntz,
    RelationshipToClient string?, EnrolleInCPIMS string?, CPIMSUniqueIdentifier string?,
    PartnerOfferingOVCServices string?, OVCExitReason string, ExitDate timestamp_ntz,
    DateCreated timestamp_ntz
""")

ADVERSE_EVENTS = layout("""
    PatientPK bigint, PatientID string, FacilityID int, SiteCode int, EMR string, Project string,
    AdverseEvent string?, AdverseEventStartDate timestamp_ntz?, AdverseEventEndDate timestamp_ntz?,
    Severity string?, VisitDate timestamp_ntz?, AdverseEventActionTaken string?,
    AdverseEventClinicalOutcome string?, AdverseEventIsPregnant string?, AdverseEventCause string?,
    AdverseEventRegimen string?, DateCreated timestamp_ntz
""")

MNCH_PATIENTS = layout("""
    Pkv string, PatientPK bigint, SiteCode int, PatientMNCH_ID string, EncounterID bigint,
    VisitDate timestamp_ntz, PatientHEI_ID string, Emr string, Project string, FacilityName string,
    Gender string, DOB timestamp_ntz, FirstEnrollmentAtMNCH timestamp_ntz, Occupation string,
    MaritalStatus string?, EducationLevel string, PatientResidentCounty string,
    PatientResidentSubCounty string, PatientResidentWard string?, Inschool string?,
    DateCreated timestamp_ntz
""")

MNCH_ART = layout("""
    PatientPK bigint, SiteCode int, PatientMNCH_ID string, PatientHEI_ID string, PatientID string,
    Emr string, Project string, FacilityName string, RegistrationAtCCC timestamp_ntz,
    StartARTDate timestamp_ntz, StartRegimen string, StartRegimenLine string, StatusAtCCC string,
    DateStartedCurrentRegimen timestamp_ntz, LastRegimen string, LastRegimenLine string,
    DateCreated timestamp_ntz
""")

INFANTS = layout("""
    PatientPK bigint, SiteCode int, Emr string, Project string, FacilityName string,
    PatientMNCH_ID string, PatientHEI_ID string, 1stDNAPCRDate timestamp_ntz,
    2ndDNAPCRDate timestamp_ntz, 3rdDNAPCRDate timestamp_ntz, ConfirmatoryPCRDate timestamp_ntz,
    BasellineVLDate timestamp_ntz?, FinalAntibodyDate timestamp_ntz?, 1stDNAPCR string,
    2ndDNAPCR string, 3rdDNAPCR string, ConfirmatoryPCR string, BasellineVL int?,
    FinalAntibody string?, HEIExitDate timestamp_ntz?, HEIHIVStatus string?,
    HEIExitCriteria string?, DateCreated timestamp_ntz
""")

MOTHER_BABY_PAIRS = layout("""
    BabyPatientPK bigint, MotherPatientPK bigint, SiteCode int, PatientHEI_ID string,
    MotherMNCH_ID string, PatientIDCCC string, Emr string, Project string, FacilityName string,
    DateCreated timestamp_ntz
""")
