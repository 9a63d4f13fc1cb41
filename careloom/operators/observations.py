"""Operators for observations, in both row-level (``obs``) and packed (``flat_obs``) form."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careloom.functions import packed
from careloom.functions.dates import parse_iso_date
from careloom.functions.literals import sql_list
from careloom.functions.numbers import parse_number, format_plain_decimal
from careloom.operators.sizing import broadcast_if_small
from careloom.operators.skew import find_hot_keys

NAME_SEPARATOR = " | "
MEMBER_ORDER = ("concept_id", "value_coded", "obs_id")
# Observation IDs are unique, so an ID range of this width caps the chunk size for a hot group.
IDS_PER_CHUNK = 100_000


def exclude_voided(df: DataFrame) -> DataFrame:
    """Return the records that have not been voided."""
    return df.where("voided = 0")


def filter_by_encounter_type(encounters: DataFrame, *encounter_types: int) -> DataFrame:
    """Return the rows with one of the given encounter types."""
    return encounters.where(f"encounter_type IN {sql_list(encounter_types)}")


def get_preferred_names(concept_name: DataFrame) -> DataFrame:
    """Return the non-voided preferred concept names. A concept can have none or several."""
    return (
        exclude_voided(concept_name)
        .where("locale_preferred = 1")
        .select("concept_id", "name")
    )


def get_names_by_code(concept_name: DataFrame) -> DataFrame:
    """Return the minimum preferred ``name`` per concept, keyed by its ID as a string (``code``)."""
    by_code = get_preferred_names(concept_name).groupBy(
        F.expr("CAST(concept_id AS STRING) AS code")
    )
    return by_code.agg(F.min("name").alias("name"))


def parse_packed_obs(df: DataFrame) -> DataFrame:
    """Replace the packed ``obs`` column with the normalized form used by ``functions.packed``."""
    return df.withColumn(packed.ANSWERS_COLUMN, packed.normalize_entries("obs")).drop(
        "obs"
    )


def filter_by_obs(df: DataFrame, concepts: Collection[int]) -> DataFrame:
    """Like ``parse_packed_obs``, but keep only rows with an entry for any of the concepts."""
    # The generator blocks predicate pushdown, which would repeat the parsing for every reference.
    parsed_once = F.explode_outer(F.array(packed.normalize_entries("obs")))
    candidates = df.where(packed.mentions("obs", *concepts))
    return (
        candidates.withColumn(packed.ANSWERS_COLUMN, parsed_once)
        .drop("obs")
        .where(packed.has_concept(*concepts))
    )


def prune_packed_obs(df: DataFrame, concepts: Collection[int]) -> DataFrame:
    """Keep all rows, but null out ``obs`` if it has none of the concepts, to shrink a shuffle."""
    return df.withColumn("obs", F.when(packed.mentions("obs", *concepts), F.col("obs")))


def obs_to_columns(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Extract typed columns from the answers, then drop the text to keep it out of later stages."""
    return df.withColumns(dict(columns)).drop(packed.ANSWERS_COLUMN)


def join_packed_obs(visits: DataFrame, flat_obs: DataFrame) -> DataFrame:
    """Join each visit to the packed answers for its encounter and person, and add ``is_packed``.

    Parsing costs more than shuffling, so only matched rows are parsed. The join key is the
    encounter alone, so its partitioning is shared with other joins; the person is checked after.
    """
    packed_df = flat_obs.selectExpr("encounter_id", "person_id AS packed_for", "obs")
    same_person = "packed_for <=> person_id"
    joined_df = visits.join(packed_df, "encounter_id", "left").selectExpr(
        *visits.columns,
        f"{same_person} AS is_packed",
        f"if({same_person}, obs, NULL) AS obs",
    )
    return parse_packed_obs(joined_df)


def unpack_obs(flat_obs: DataFrame) -> DataFrame:
    """Explode packed observations into one typed row per entry, with its 1-based position."""
    exploded_df = flat_obs.select(
        "person_id",
        "encounter_id",
        F.posexplode(packed.entries("obs")).alias("index", "entry"),
    )
    parsed_df = exploded_df.selectExpr(
        "person_id",
        "encounter_id",
        "index + 1 AS position",
        "CAST(substring_index(entry, '=', 1) AS INT) AS concept_id",
        "substr(entry, instr(entry, '=') + 1) AS value",
    )
    value = F.col("value")
    return parsed_df.withColumns(
        {"value_number": parse_number(value), "value_date": parse_iso_date(value)}
    )


def packed_value() -> Column:
    """Return an observation's value for packing: its first non-null value column, as a string."""
    return F.coalesce(
        F.expr("CAST(value_coded AS STRING)"),
        format_plain_decimal(F.col("value_numeric")),
        F.expr("CAST(CAST(value_datetime AS DATE) AS STRING)"),
        "value_text",
        F.expr("CAST(value_drug AS STRING)"),
        "value_modifier",
    )


def pack_obs(obs: DataFrame, by: str = "obs_group_id") -> DataFrame:
    """Pack the non-voided observations of each group or encounter into one row.

    ``obs`` holds their values and ``obs_datetimes`` their dates, ordered by concept, coded value
    and ID. A hot group is sorted and packed in chunks, so the final task only has to concatenate
    the chunks into the output string.
    """
    return merge_packed_members(pack_each_member(obs, by), by)


def pack_each_member(obs: DataFrame, by: str = "obs_group_id") -> DataFrame:
    """Pack each non-voided observation that has a group into its own row. Supports streaming."""
    obs_date = F.expr(
        "if(value IS NULL, NULL, CAST(CAST(obs_datetime AS DATE) AS STRING))"
    )
    members_df = (
        exclude_voided(obs)
        .where(f"{by} IS NOT NULL")
        .withColumn("value", packed_value())
    )
    return members_df.select(
        by,
        *MEMBER_ORDER,
        F.lit(1).alias("members"),
        packed.entry(F.col("concept_id"), F.col("value")).alias("obs"),
        packed.entry(F.col("concept_id"), obs_date).alias("obs_datetimes"),
        F.col("date_created").alias("max_date_created"),
    )


def merge_packed_members(members_df: DataFrame, by: str = "obs_group_id") -> DataFrame:
    """Merge the output of ``pack_each_member`` into one row per group."""
    hot_keys = find_hot_keys(members_df, by)
    if not hot_keys:
        return _merge_packed_rows(members_df, [by], MEMBER_ORDER)

    regular_df, hot_df = hot_keys.split(members_df, by)
    chunk_key = ["concept_id", "value_coded", "id_range"]
    chunked_df = hot_df.selectExpr("*", f"obs_id DIV {IDS_PER_CHUNK} AS id_range")
    merged_hot_df = _merge_packed_rows(
        _merge_packed_rows(chunked_df, [by, *chunk_key], MEMBER_ORDER), [by], chunk_key
    )
    return _merge_packed_rows(regular_df, [by], MEMBER_ORDER).unionByName(merged_hot_df)


def collect_labels(
    obs: DataFrame,
    concept_name: DataFrame,
    by: Sequence[str],
    conditions: Mapping[str, str],
) -> DataFrame:
    """Concatenate the distinct, sorted names of coded answers per group, or null if there are none.

    ``conditions`` maps each output column to the SQL predicate that selects its non-voided
    observations. Names are deduplicated, so the concept dictionary bounds the size of each list
    regardless of group size.
    """
    names_df = get_preferred_names(concept_name).withColumnRenamed(
        "concept_id", "value_coded"
    )
    filtered_df = exclude_voided(obs).where(
        " OR ".join(f"({condition})" for condition in conditions.values())
    )
    labeled_df = filtered_df.join(broadcast_if_small(names_df), "value_coded")
    label_sets_df = labeled_df.groupBy(*by).agg(
        *(
            F.expr(f"collect_set(name) FILTER (WHERE {condition}) AS {column}")
            for column, condition in conditions.items()
        )
    )
    concat_template = (
        "if(size({0}) = 0, NULL, array_join(sort_array({0}), '" + NAME_SEPARATOR + "'))"
    )
    return label_sets_df.withColumns(
        {column: F.expr(concat_template.format(column)) for column in conditions}
    )


def min_concept_value(concept: int, column: str = "value_coded") -> Column:
    """Aggregate observations to the concept's value, taking the minimum if there are several."""
    return F.expr(f"min({column}) FILTER (WHERE concept_id = {concept})")


def has_coded_answer(concept: int, answer: int) -> Column:
    """Aggregate observations to a flag for whether the concept has the given coded answer."""
    return F.expr(f"bool_or(concept_id = {concept} AND value_coded = {answer})")


def join_obs_groups(
    obs: DataFrame,
    parent_concepts: Collection[int],
    members: Mapping[str, tuple[int, str]],
) -> DataFrame:
    """Return one row per parent observation that has members, with a column per member.

    Voided parents and members are excluded. ``members`` maps each output column to its concept and
    value column. Members are aggregated to one row per group first, so the join is one-to-one.
    """
    member_concepts = sql_list(concept for concept, _ in members.values())
    member_values_df = (
        exclude_voided(obs)
        .where(f"obs_group_id IS NOT NULL AND concept_id IN {member_concepts}")
        .groupBy(F.expr("obs_group_id AS obs_id"))
        .agg(
            *(
                min_concept_value(*member).alias(name)
                for name, member in members.items()
            )
        )
    )
    parents_df = exclude_voided(obs).where(f"concept_id IN {sql_list(parent_concepts)}")
    return parents_df.select("obs_id", "encounter_id", "concept_id").join(
        member_values_df, "obs_id"
    )


def _merge_packed_rows(
    df: DataFrame, key_cols: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Merge packed rows, either single members or partial aggregates, into one row per key."""
    part_struct = (
        f"if(obs IS NULL, NULL, struct({', '.join(order)}, obs, obs_datetimes))"
    )
    merged_df = df.groupBy(*key_cols).agg(
        F.sum("members").alias("members"),
        F.expr(f"sort_array(collect_list({part_struct})) AS parts"),
        F.max("max_date_created").alias("max_date_created"),
    )
    concat_exprs = (
        f"if(size(parts) = 0, NULL, array_join(parts.{column}, '{packed.SEPARATOR}')) AS {column}"
        for column in ("obs", "obs_datetimes")
    )
    return merged_df.selectExpr(*key_cols, "members", *concat_exprs, "max_date_created")
