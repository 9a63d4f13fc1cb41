"""Encounter-level extracts built from the patient summary: visits, pharmacy and TB care."""

from typing import Unpack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careloom import codebooks, codes
from careloom.extracts import layouts
from careloom.extracts.definition import (
    VISIT_HEADER_COLUMNS,
    Extract,
    ExtractOptions,
    ExtractInputs,
    run_extract,
)
from careloom.extracts.patients import PATIENTS, PROVIDER, patient_roster
from careloom.functions import packed
from careloom.functions.clinical import impute_appointment, impute_last_menstrual_period
from careloom.functions.decode import decode_codes
from careloom.functions.literals import sql, sql_list
from careloom.functions.numbers import round_to_int
from careloom.functions.text import pseudonym
from careloom.operators.observations import (
    join_packed_obs,
    collect_labels,
    obs_to_columns,
    parse_packed_obs,
)
from careloom.operators.reduce import (
    VISIT_ORDER,
    deduplicate_visits,
    select_visit_columns,
)
from careloom.operators.shaping import names
from careloom.operators.sites import attach_site
from careloom.operators.timelines import Timelines, cumulative_flag
from careloom.records.findings import add_tb_findings, family_planning_label
from careloom.records.regimens import with_regimen_names

# Summary columns required by the visit and IPT extracts.
VISIT_INPUT_COLUMNS = names("""
    location_id, encounter_type, visit_type, scheduled_visit, height, weight, cur_who_stage, edd,
    is_pregnant, is_mother_breastfeeding, cur_arv_adherence, cur_arv_meds, rtc_date
""")
TB_INPUT_COLUMNS = names(
    "location_id, on_ipt, on_tb_tx, tb_tx_start_date, ipt_stop_date, date_created"
)

# Concept IDs for the questions and answers on the visit forms.
VITAL_SIGNS = {
    "Temp": 5088,
    "PulseRate": 5087,
    "RespiratoryRate": 5242,
    "OxygenSaturation": 5092,
    "MUAC": 1343,
}
SYSTOLIC = 5085
DIASTOLIC = 5086
MENSTRUATION = 2061
MENOPAUSE = 5990
CLINICAL_NOTES = 7222
TB_SYMPTOM = 6174
TB_SYMPTOMS = {
    "Cough": 6171,
    "Fever": 8065,
    "NoticeableWeightLoss": 832,
    "NightSweats": 8061,
}
TB_SCREENING = 8292
EVALUATED_FOR_IPT = 9742

# Visit types where a treatment supporter attends on the patient's behalf.
SUPPORTER_VISIT_TYPES = (43, 80, 104, 118, 120, 123)
ATTENDEE_TYPE_SQL = f"""
    CASE
        WHEN visit_type IN {sql_list(SUPPORTER_VISIT_TYPES)} THEN 'Treatment Supporter'
        WHEN visit_type IS NOT NULL AND encounter_type = {codes.DRUG_REFILL} THEN 'Drug Re-fill'
        ELSE 'Self'
    END
"""


def _build_visits(inputs: ExtractInputs) -> DataFrame:
    """Build one row per non-outreach summary encounter, attributed to the site where it occurred.

    Vital signs and notes come from the packed observations. Infections come from the raw
    observations, where each of several answers can be resolved to its concept name.
    """
    sources = inputs.sources
    summary = sources["hiv_summary"].where(f"encounter_type <> {codes.OUTREACH}")
    # Deduplicating on encounter_id also partitions the rows by the key of the next two joins.
    visits = select_visit_columns(summary, VISIT_INPUT_COLUMNS).dropDuplicates(
        ["encounter_id"]
    )
    with_obs = obs_to_columns(
        join_packed_obs(
            attach_site(visits, sources["site_location"]), sources["flat_obs"]
        ),
        {
            **{
                name: packed.extract_integer(concept)
                for name, concept in VITAL_SIGNS.items()
            },
            "BP": F.concat(packed.text(SYSTOLIC), F.lit("/"), packed.text(DIASTOLIC)),
            "Menopausal": F.when(packed.has_answer(MENSTRUATION, MENOPAUSE), 1),
            "FamilyPlanningMethod": family_planning_label(),
            "ClinicalNotes": packed.text(CLINICAL_NOTES),
            "has_problem": packed.has_concept(codes.PROBLEM_ADDED),
        },
    )
    infections = collect_labels(
        sources["obs"],
        sources["concept_name"],
        ["encounter_id"],
        {"OI": f"concept_id = {codes.PROBLEM_ADDED}"},
    )
    with_infections = with_obs.join(infections, "encounter_id", "left")
    with_patient = inputs.attach_patient(with_infections, "hiv_summary")
    return (
        with_regimen_names(with_patient, sources, {"CurrentRegimen": "cur_arv_meds"})
        .withColumns(
            {
                "VisitType": decode_codes(
                    "scheduled_visit", codebooks.VISIT_TYPES, "Unknown"
                ),
                "VisitBy": F.expr(ATTENDEE_TYPE_SQL),
                "Height": round_to_int("height"),
                "Weight": round_to_int("weight"),
                "LMP": impute_last_menstrual_period("edd"),
                "NextAppointmentDate": impute_appointment("rtc_date", "VisitDate"),
            }
        )
        .selectExpr(
            "*",
            "'ART' AS Service",
            "cur_who_stage AS WHOStage",
            "is_pregnant AS Pregnant",
            "is_mother_breastfeeding AS Breastfeeding",
            "if(has_problem, VisitDate, NULL) AS OIDate",
            "cur_arv_adherence AS Adherence",
            "cur_arv_adherence AS AdherenceCategory",
        )
    )


def _build_pharmacy(inputs: ExtractInputs) -> DataFrame:
    """Treat each encounter with a regimen as a dispensing event, since no source records these."""
    sources = inputs.sources
    summary = sources["hiv_summary"].where("cur_arv_meds IS NOT NULL")
    visits = deduplicate_visits(summary, ["location_id", "cur_arv_meds", "rtc_date"])
    enriched = attach_site(
        inputs.attach_patient(visits, "hiv_summary"), sources["site_location"]
    )
    return with_regimen_names(enriched, sources, {"Drug": "cur_arv_meds"}).selectExpr(
        "*",
        "VisitDate AS DispenseDate",
        "rtc_date AS ExpectedReturn",
        "datediff(rtc_date, VisitDate) AS Duration",
        f"{sql(PROVIDER)} AS Provider",
        "'HIV Treatment' AS TreatmentType",
    )


def _build_ipt(inputs: ExtractInputs) -> DataFrame:
    """Build one row per clinical visit at a site.

    The warehouse's "start" and "discontinuation" flags for preventive therapy are derived from the
    TB treatment columns.
    """
    sources = inputs.sources
    summary = sources["hiv_summary"].where("is_clinical_encounter = 1")
    visits = attach_site(
        deduplicate_visits(summary, TB_INPUT_COLUMNS), sources["site_location"]
    )
    timelines = Timelines.of(visits, sources.hot("hiv_summary")).running(
        VISIT_ORDER, EverOnIPT=cumulative_flag(F.col("on_ipt"))
    )
    forms = sources["flat_obs"].selectExpr(
        "encounter_id AS VisitID", "person_id AS PatientPK", "obs"
    )
    enriched = inputs.attach_patient(timelines.rows(), "hiv_summary")
    with_screening = obs_to_columns(
        add_tb_findings(
            parse_packed_obs(enriched.join(forms, ["VisitID", "PatientPK"], "left"))
        ),
        {
            **{
                name: F.when(packed.has_answer(TB_SYMPTOM, symptom), 1)
                for name, symptom in TB_SYMPTOMS.items()
            },
            "TBScreening": packed.extract_label(
                TB_SCREENING, codebooks.TB_SCREENING_RESULTS
            ),
            "EvaluatedForIPT": packed.has_answer(EVALUATED_FOR_IPT, codes.YES).cast(
                "int"
            ),
        },
    )
    month_start_sql = sql(inputs.settings.month_start)
    started_this_month = (
        f"trunc(CAST(tb_tx_start_date AS DATE), 'month') = {month_start_sql}"
    )
    hash_cols = {
        f"{name}Hash": pseudonym(F.col(name)) for name in ("PatientPK", "PatientID")
    }
    return with_screening.withColumns(hash_cols).selectExpr(
        "*",
        "on_ipt AS OnIPT",
        "on_tb_tx AS OnTBDrugs",
        "on_tb_tx AS StartAntiTBs",
        "on_tb_tx AS TPTDiscontinuation",
        "tb_tx_start_date AS TBRxStartDate",
        "ipt_stop_date AS DateOfDiscontinuation",
        "date_created AS Date_Last_Modified",
        f"if(on_ipt = 0 AND {started_this_month}, 'yes', 'no') AS StartIPT",
    )


VISITS = Extract(
    name="visit_extract",
    build=_build_visits,
    layout=layouts.VISITS,
    key=("VisitID",),
    core=VISIT_HEADER_COLUMNS + names("""
        VisitType, VisitBy, Height, Weight, Temp, PulseRate, RespiratoryRate, OxygenSaturation,
        MUAC, BP, WHOStage, LMP, Pregnant, FamilyPlanningMethod, OI, Adherence, CurrentRegimen,
        NextAppointmentDate, ClinicalNotes
    """),
    reads=("hiv_summary", "flat_obs", "obs", "concept_name", "site_location"),
    master=PATIENTS,
    derive_patients=patient_roster,
    linked=("obs",),
    sited_by="hiv_summary",
)

PHARMACY = Extract(
    name="pharmacy_extract",
    build=_build_pharmacy,
    layout=layouts.PHARMACY,
    key=("VisitID",),
    core=names("""
        PatientPK, SiteCode, PatientID, FacilityName, VisitID, Drug, Provider, DispenseDate,
        Duration, ExpectedReturn, TreatmentType
    """),
    reads=("hiv_summary", "concept_name", "site_location"),
    master=PATIENTS,
    derive_patients=patient_roster,
    sited_by="hiv_summary",
)

TB_PREVENTION = Extract(
    name="ipt_extract",
    build=_build_ipt,
    layout=layouts.IPT,
    key=("VisitID",),
    core=VISIT_HEADER_COLUMNS + names("""
        PatientPKHash, PatientIDHash, OnTBDrugs, OnIPT, EverOnIPT, Cough, Fever,
        NoticeableWeightLoss, NightSweats, ICFActionTaken, TestResult, EvaluatedForIPT,
        TBRxStartDate, TBScreening, StartIPT, DateOfDiscontinuation
    """),
    reads=("hiv_summary", "flat_obs", "site_location"),
    master=PATIENTS,
    derive_patients=patient_roster,
    sited_by="hiv_summary",
    crosses_sites=True,
)


def visit_extract(
    spark: SparkSession, source_dir: str, **options: Unpack[ExtractOptions]
) -> DataFrame:
    """Publish one row per clinic visit: vital signs, infections, regimen and next appointment."""
    return run_extract(VISITS, spark, source_dir, **options)


def pharmacy_extract(
    spark: SparkSession, source_dir: str, **options: Unpack[ExtractOptions]
) -> DataFrame:
    """Publish one row per encounter with a regimen: drug names and days of supply."""
    return run_extract(PHARMACY, spark, source_dir, **options)


def ipt_extract(
    spark: SparkSession, source_dir: str, **options: Unpack[ExtractOptions]
) -> DataFrame:
    """Publish one row per clinical visit: TB screening, tests and preventive therapy to date."""
    return run_extract(TB_PREVENTION, spark, source_dir, **options)
