"""Resolve each person to a single name, address and identifier of each type.

The source can hold several non-voided entries of the same type, with no timestamp to order them
by. The minimum value is selected so that the result is deterministic.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from careloom import codes
from careloom.functions.literals import sql_list
from careloom.operators.observations import exclude_voided, get_names_by_code
from careloom.operators.shaping import names
from careloom.operators.sizing import broadcast_if_small
from careloom.sources.catalog import Sources

IDENTIFIER_TYPES = {
    "clinic": codes.CLINIC_NUMBER,
    "infant": codes.INFANT_NUMBER,
    "network": codes.NETWORK_NUMBER,
    "old_record": codes.LEGACY_RECORD_NUMBER,
}
CODED_ATTRIBUTES = {"Occupation": codes.OCCUPATION, "EducationLevel": codes.EDUCATION}
DEMOGRAPHIC_COLUMNS = names("""
    PatientPK, Pkv, Gender, DOB, PatientID, PatientHEI_ID, PatientMNCH_ID, Occupation,
    EducationLevel, PatientResidentCounty, PatientResidentSubCounty
""")


def resolve_identifiers(patient_identifier_df: DataFrame) -> DataFrame:
    """Return each person's clinic (without dashes), infant and mother-and-child identifiers."""
    type_filter = f"identifier_type IN {sql_list(IDENTIFIER_TYPES.values())}"
    pivoted_df = (
        exclude_voided(patient_identifier_df)
        .where(type_filter)
        .groupBy("patient_id")
        .agg(
            *(
                F.expr(
                    f"min(identifier) FILTER (WHERE identifier_type = {type_id}) AS {name}"
                )
                for name, type_id in IDENTIFIER_TYPES.items()
            )
        )
    )
    return pivoted_df.selectExpr(
        "patient_id AS PatientPK",
        "replace(clinic, '-') AS PatientID",
        "infant AS PatientHEI_ID",
        "coalesce(network, old_record) AS PatientMNCH_ID",
        "network AS network_number",
    )


def add_match_keys(person_df: DataFrame) -> DataFrame:
    """Add ``Gender``, ``DOB`` and ``Pkv``, the warehouse's phonetic key for record linkage.

    All three are null for a voided person, and the key is null if any of its components is null.
    """
    key_inputs_df = person_df.withColumns(
        {
            "Gender": F.expr("if(voided = 0, gender, NULL)"),
            "DOB": F.expr("if(voided = 0, CAST(birthdate AS TIMESTAMP_NTZ), NULL)"),
            "chosen_name": _min_non_voided("names", "given_name", "family_name"),
        }
    )
    given_col = "chosen_name.given_name"
    family_col = "chosen_name.family_name"
    match_key = F.concat(
        "Gender", given_col, F.soundex(given_col), F.soundex(family_col), F.year("DOB")
    )
    return key_inputs_df.withColumn("Pkv", match_key).drop("chosen_name")


def enrich_person(person_df: DataFrame, concept_name_df: DataFrame) -> DataFrame:
    """Return each person's match key, gender, date of birth, address, occupation and education."""
    details_df = add_match_keys(person_df).withColumns(
        {
            "address": _min_non_voided("addresses", "address1", "address2"),
            **{
                f"{name}_code": _get_attribute_value(type_id)
                for name, type_id in CODED_ATTRIBUTES.items()
            },
        }
    )
    labels_df = get_names_by_code(concept_name_df).where(f"code <> '{codes.OTHER}'")
    for name in CODED_ATTRIBUTES:
        lookup_df = labels_df.selectExpr(f"code AS {name}_code", f"name AS {name}")
        details_df = details_df.join(
            broadcast_if_small(lookup_df), f"{name}_code", "left"
        )
    return details_df.selectExpr(
        "person_id AS PatientPK",
        "Pkv",
        "Gender",
        "DOB",
        *CODED_ATTRIBUTES,
        "address.address1 AS PatientResidentCounty",
        "address.address2 AS PatientResidentSubCounty",
    )


def with_identifiers(patients_df: DataFrame, sources: Sources) -> DataFrame:
    """Add identifiers to a DataFrame with one row per ``PatientPK``."""
    return patients_df.join(
        resolve_identifiers(sources["patient_identifier"]), "PatientPK", "left"
    )


def with_demographics(patients_df: DataFrame, sources: Sources) -> DataFrame:
    """Add identifiers and demographics to a DataFrame with one row per ``PatientPK``."""
    details_df = enrich_person(sources["person"], sources["concept_name"])
    return with_identifiers(patients_df, sources).join(details_df, "PatientPK", "left")


def patient_demographics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the match key, identifiers, address, occupation and education per person record."""
    sources = Sources(spark, source_dir)
    details_df = enrich_person(sources["person"], sources["concept_name"])
    return with_identifiers(details_df, sources).select(*DEMOGRAPHIC_COLUMNS)


def _min_non_voided(array_col: str, *fields: str) -> Column:
    """Return an array's minimum non-voided struct. A null flag before each field sorts nulls last."""
    sort_fields = ", ".join(
        f"i.{field} IS NULL, i.{field} AS {field}" for field in fields
    )
    return F.expr(
        f"array_min(transform({array_col}, i -> if(i.voided = 0, struct({sort_fields}), NULL)))"
    )


def _get_attribute_value(type_id: int) -> Column:
    predicate = f"a.voided = 0 AND a.person_attribute_type_id = {type_id}"
    return F.expr(
        f"array_min(transform(attributes, a -> if({predicate}, a.value, NULL)))"
    )
