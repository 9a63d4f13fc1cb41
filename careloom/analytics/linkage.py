"""Record linkage: duplicate patient clusters and contact networks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careloom import codes
from careloom.functions.text import ascii_upper, bare_identifier
from careloom.operators.components import connected_components
from careloom.operators.observations import exclude_voided, filter_by_encounter_type
from careloom.operators.sizing import stage_if_large
from careloom.operators.skew import salted_join
from careloom.records.demographics import add_match_keys
from careloom.sources.catalog import Sources


def build_duplicate_edges(sources: Sources) -> DataFrame:
    """Build edges between non-voided persons sharing a match key or an identifier of the same type.

    Each person is linked only to the minimum person id for the key. This gives the same connected
    components as linking all pairs, with one edge per person and key.
    """
    persons = exclude_voided(sources["person"])
    phonetic_keys = add_match_keys(persons).select(
        "person_id", F.concat(F.lit("key:"), ascii_upper("Pkv")).alias("shared")
    )
    identifier_key = F.concat(
        "identifier_type", F.lit(":"), ascii_upper(bare_identifier("identifier"))
    )
    identifiers = exclude_voided(sources["patient_identifier"]).select(
        F.expr("patient_id AS person_id"), identifier_key.alias("shared")
    )
    hot_keys = sources.hot("patient_identifier")
    valid_identifiers = salted_join(
        identifiers.distinct(), persons.select("person_id"), "person_id", hot_keys
    )
    person_keys = stage_if_large(
        phonetic_keys.unionByName(valid_identifiers).where("shared IS NOT NULL"),
        "held-keys",
    )
    duplicate_keys = (
        person_keys.groupBy("shared")
        .agg(F.min("person_id").alias("first_holder"), F.count("*").alias("holders"))
        .where("holders > 1")
    )
    return salted_join(person_keys, duplicate_keys, "shared").selectExpr(
        "person_id AS a", "first_holder AS b"
    )


def build_contact_edges(sources: Sources) -> DataFrame:
    """Build edges from patients to their listed contacts, matched on unambiguous clinic numbers."""
    clinic_number_lookup = (
        exclude_voided(sources["patient_identifier"])
        .where(f"identifier_type = {codes.CLINIC_NUMBER}")
        .groupBy(bare_identifier("identifier").alias("number"))
        .agg(F.min("patient_id").alias("b"), F.max("patient_id").alias("last_holder"))
        .where("b = last_holder")
    )
    contact_numbers = (
        exclude_voided(sources["obs"])
        .where(
            f"concept_id = {codes.CONTACT_CLINIC_NUMBER} AND obs_group_id IS NOT NULL"
        )
        .select("encounter_id", bare_identifier("value_text").alias("number"))
        .dropna()
        .distinct()
    )
    listing_encounters = filter_by_encounter_type(
        exclude_voided(sources["encounter"]), codes.CONTACT_LISTING
    )
    index_patients = listing_encounters.selectExpr("encounter_id", "patient_id AS a")
    matched_contacts = salted_join(
        stage_if_large(contact_numbers, "mentions"), clinic_number_lookup, "number"
    )
    return matched_contacts.join(index_patients, "encounter_id").select("a", "b")


def duplicate_patient_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster probable duplicate person records, including transitive matches.

    A patient with two records is double-counted, and may appear lost to follow-up under one of them.
    The cluster id is its minimum person id; records without a duplicate are excluded.
    """
    return connected_components(
        build_duplicate_edges(Sources(spark, source_dir))
    ).selectExpr(
        "vertex AS person_id",
        "component AS cluster_id",
        "component_size AS cluster_size",
    )


def contact_networks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group patients into networks of listed contacts, for planning index testing.

    Edges are undirected and deduplicated. The network id is its minimum person id.
    """
    return connected_components(
        build_contact_edges(Sources(spark, source_dir))
    ).selectExpr(
        "vertex AS person_id",
        "component AS network_id",
        "component_size AS network_size",
        "degree AS direct_contacts",
    )
