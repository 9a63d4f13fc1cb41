"""Cohort operations. A cohort is a set of persons, held in a DataFrame with a ``person_id`` column."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careloom.codes import TEST_PATIENT
from careloom.operators.skew import HotKeys, semi_join_keys


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_keys(*cohorts: DataFrame) -> DataFrame:
    """Return the distinct ``person_id`` values across all cohorts."""
    return union_all(*(cohort.select("person_id") for cohort in cohorts)).distinct()


def explode_matching_names(conditions: Mapping[str, str]) -> Column:
    """Explode each row into the names of the conditions it matches, checking all in one scan."""
    matching_names = (
        F.when(F.expr(condition), name) for name, condition in conditions.items()
    )
    return F.explode(F.array_compact(F.array(*matching_names)))


def restrict_to_cohort(
    df: DataFrame,
    cohort: DataFrame,
    person_col: str = "person_id",
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Keep the rows whose ``person_col`` value is in the cohort."""
    return semi_join_keys(df, cohort.selectExpr(f"person_id AS {person_col}"), hot_keys)


def get_test_patients(person_df: DataFrame) -> DataFrame:
    """Return the IDs of persons flagged as dummy records for training or testing."""
    is_test_attribute = f"a.voided = 0 AND a.person_attribute_type_id = {TEST_PATIENT}"
    test_patients_df = person_df.where(
        f"exists(attributes, a -> {is_test_attribute} AND lower(a.value) = 'true')"
    )
    return test_patients_df.select("person_id")


def exclude_test_patients(
    df: DataFrame, person_df: DataFrame, key: str = "person_id"
) -> DataFrame:
    """Drop the rows that belong to test patients. See :func:`get_test_patients`."""
    return df.join(get_test_patients(person_df).toDF(key), key, "left_anti")
