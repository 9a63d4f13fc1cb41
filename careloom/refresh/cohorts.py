"""Predefined cohorts that select the patients operators rebuild for each extract."""

from collections.abc import Mapping
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careloom import codes
from careloom.codebooks import LAB_TESTS
from careloom.extracts.mother_child import (
    get_latest_attendance,
    filter_active_attendance,
)
from careloom.extracts.patients import EXIT_STATUS_FILTER, PATIENTS
from careloom.extracts.support import CONTACTS
from careloom.functions.literals import sql, sql_list
from careloom.operators.cohorts import explode_matching_names, union_all
from careloom.operators.sizing import stage_if_large
from careloom.plans.dockets import CARE, build_docket
from careloom.settings import Settings, start_of_day
from careloom.sources.catalog import Sources
from careloom.sources.schemas import PERSON_ID_COLUMNS
from careloom.storage.warehouse import Warehouse

COHORT_TABLE = "rebuild_cohorts"
REMAINING_COHORT_TABLE = "remaining_runbook_cohorts"
# Enrolments at this location do not count towards the OVC cohort.
EXCLUDED_LOCATION = 195
NOT_VOIDED = "voided = 0"


@dataclass(frozen=True)
class CohortRule:
    """A rule that selects every person with a row in ``table`` matching all ``conditions``.

    If ``on_form`` is set, the row must also belong to an encounter matching that predicate.
    """

    table: str
    conditions: tuple[str, ...]
    on_form: str | None = None

    @property
    def condition(self) -> str:
        """The conditions combined with ``AND`` into a single SQL predicate."""
        return " AND ".join(f"({condition})" for condition in self.conditions)


def _created_since(since: date) -> str:
    return f"date_created >= {sql(start_of_day(since))}"


def _encounter_since(since: date) -> str:
    return f"encounter_datetime >= {sql(start_of_day(since))}"


def _encounter_type_in(*type_ids: int) -> str:
    return f"encounter_type IN {sql_list(type_ids)}"


def _concept_in(*concept_ids: int) -> str:
    return f"concept_id IN {sql_list(concept_ids)}"


STANDING_COHORTS = {
    "patients": CohortRule(
        "hiv_summary",
        ("is_clinical_encounter = 1", "next_clinical_datetime_hiv IS NULL"),
    ),
    "pharmacy": CohortRule(
        "hiv_summary", ("cur_arv_meds IS NOT NULL", _created_since(date(2022, 10, 1)))
    ),
    "visits": CohortRule("hiv_summary", (_created_since(date(2022, 1, 1)),)),
    "baselines": CohortRule(
        "hiv_summary",
        (
            "arv_first_regimen_start_date IS NOT NULL OR enrollment_date IS NOT NULL",
            _encounter_since(date(2021, 12, 1)),
        ),
    ),
    "ipt": CohortRule(
        "hiv_summary",
        (
            _encounter_type_in(*codes.ADULT_ENCOUNTER_TYPES),
            _encounter_since(date(2021, 4, 1)),
        ),
    ),
    "labs": CohortRule(
        "obs", (NOT_VOIDED, _concept_in(*LAB_TESTS), _created_since(date(2022, 9, 1)))
    ),
    "depression": CohortRule(
        "obs",
        (
            NOT_VOIDED,
            _concept_in(*codes.DEPRESSION_ITEMS),
            _created_since(date(2022, 1, 1)),
        ),
    ),
    "alcohol": CohortRule(
        "obs",
        (_concept_in(codes.ALCOHOL_USE), _created_since(date(2021, 4, 1))),
        on_form=_encounter_type_in(codes.ADULT_INITIAL),
    ),
    "covid": CohortRule(
        "encounter",
        (
            NOT_VOIDED,
            _encounter_type_in(codes.COVID_ASSESSMENT),
            _created_since(date(2022, 4, 4)),
        ),
    ),
    "tracing": CohortRule(
        "encounter",
        (
            NOT_VOIDED,
            _encounter_type_in(codes.OUTREACH),
            _created_since(date(2022, 4, 4)),
        ),
    ),
    "contacts": CohortRule(
        "encounter",
        (_encounter_type_in(codes.CONTACT_LISTING), _created_since(date(2021, 5, 1))),
    ),
    "adherence": CohortRule(
        "encounter",
        (
            NOT_VOIDED,
            _encounter_type_in(*codes.ADHERENCE_ENCOUNTER_TYPES),
            _encounter_since(date(2021, 4, 1)),
        ),
    ),
    "ovc": CohortRule(
        "patient_program",
        (
            NOT_VOIDED,
            f"program_id = {codes.OVC_PROGRAMME}",
            f"location_id <> {EXCLUDED_LOCATION}",
            _created_since(date(2021, 4, 1)),
        ),
    ),
}

# Allergy, illness and examination concept IDs that qualify a patient for the allergy cohort.
ALLERGY_QUESTIONS = (1120, 1122, 1123, 1124, 1125, 1126, 1129, 2085, 6011, 6042)
ALLERGY_COHORT = CohortRule(
    "obs",
    (_concept_in(*ALLERGY_QUESTIONS),),
    on_form=f"{_encounter_type_in(*codes.ALLERGY_ENCOUNTER_TYPES)} AND {_encounter_since(date(2021, 4, 1))}",
)
# Cohorts defined as filters on the patient master table.
MASTER_COHORTS = {"art": "true", "adverse_events": "true", "status": EXIT_STATUS_FILTER}
CONTACTS_BUILT_SINCE = date(2021, 4, 1)
MOTHERS_ENTERED_BEFORE = date(2022, 1, 20)


def select_cohorts(sources: Sources, rules: Mapping[str, CohortRule]) -> DataFrame:
    """Return one row per ``cohort`` and ``person_id``.

    Rules with the same table and encounter filter share a single scan.
    """
    conditions_by_scan: dict[tuple[str, str | None], dict[str, str]] = {}
    for name, rule in rules.items():
        conditions_by_scan.setdefault((rule.table, rule.on_form), {})[
            name
        ] = rule.condition

    member_dfs = []
    for (table, encounter_filter), conditions in conditions_by_scan.items():
        df = sources[table].where(" OR ".join(conditions.values()))
        if encounter_filter is not None:
            encounter_ids_df = (
                sources["encounter"].where(encounter_filter).select("encounter_id")
            )
            df = df.join(encounter_ids_df, "encounter_id", "left_semi")
        cohort_col = explode_matching_names(conditions).alias("cohort")
        member_dfs.append(
            df.select(cohort_col, F.expr(f"{PERSON_ID_COLUMNS[table]} AS person_id"))
        )
    return union_all(*member_dfs).distinct()


def select_remaining_cohorts(
    sources: Sources, warehouse: Warehouse, settings: Settings
) -> DataFrame:
    """Return the cohorts not in ``STANDING_COHORTS``. Four are read from the published extracts."""
    contacts_df = CONTACTS.table(warehouse).read()
    attendance_df = stage_if_large(get_latest_attendance(sources), "attendance")
    mothers_df = attendance_df.where(
        f"program_id = {codes.MOTHERS_PROGRAMME} AND NOT {_created_since(MOTHERS_ENTERED_BEFORE)}"
    )
    member_dfs = (
        PATIENTS.table(warehouse)
        .read()
        .select(explode_matching_names(MASTER_COHORTS), "PatientPK"),
        contacts_df.where(f"DateCreated >= {sql(start_of_day(CONTACTS_BUILT_SINCE))}")
        .select(F.lit("gbv"), "PatientPK")
        .distinct(),
        select_cohorts(sources, {"allergies": ALLERGY_COHORT}),
        filter_active_attendance(attendance_df, sources, settings).select(
            F.lit("mnch_patients"), "patient_id"
        ),
        mothers_df.select(F.lit("mnch_art"), "patient_id"),
    )
    return union_all(*(df.toDF("cohort", "person_id") for df in member_dfs))


def read_cohort(warehouse: Warehouse, name: str) -> DataFrame:
    """Read a published cohort's person IDs, for use as an extract's ``persons`` argument."""
    tables = [
        warehouse.table(table) for table in (COHORT_TABLE, REMAINING_COHORT_TABLE)
    ]
    published_tables = [table for table in tables if table.exists()] or tables
    members_df = union_all(*(table.read() for table in published_tables))
    return members_df.where(f"cohort = {sql(name)}").select("person_id")


def rebuild_cohorts(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    rules: Mapping[str, CohortRule] = STANDING_COHORTS,
) -> DataFrame:
    """Publish the members of every cohort in ``rules``."""
    members_df = select_cohorts(Sources(spark, source_dir), rules)
    return (
        Warehouse(spark, target_dir)
        .table(COHORT_TABLE, order=["cohort"])
        .publish(members_df)
    )


def remaining_runbook_cohorts(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Publish the cohorts for extracts not covered by ``STANDING_COHORTS``.

    The master table and the contact listing are published first, unless already up to date.
    """
    sources = Sources(spark, source_dir)
    warehouse = Warehouse(spark, target_dir)
    build_docket(
        replace(CARE, others=(CONTACTS,)),
        sources,
        warehouse,
        settings,
        keep_current=True,
    )
    members_df = select_remaining_cohorts(sources, warehouse, settings)
    return warehouse.table(REMAINING_COHORT_TABLE, order=["cohort"]).publish(members_df)
