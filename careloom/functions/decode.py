"""Column expressions that map codes, flags and scores to labels."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from careloom.functions.literals import literal


def decode_codes(
    code: Column | str, codebook: Mapping, default: str | None = None
) -> Column:
    """Look up a code's label, returning ``default`` for null or unmapped codes."""
    label = F.try_element_at(literal(codebook), code)
    return label if default is None else F.coalesce(label, F.lit(default))


def decode_text_codes(code: Column | str, codebook: Mapping[int, str]) -> Column:
    """Look up the label of an integer code stored as a string."""
    return decode_codes(code, {str(key): label for key, label in codebook.items()})


def tristate_flag(is_yes: Column, is_no: Column) -> Column:
    """Return 1 if ``is_yes``, else 0 if ``is_no``, else null to keep unanswered distinct from no."""
    return F.when(is_yes, 1).when(is_no, 0)


def decode_flag(
    flag: Column | str, yes_label: str = "YES", no_label: str = "NO"
) -> Column:
    """Map 1 to ``yes_label``, 0 to ``no_label`` and any other value to null."""
    return decode_codes(flag, {1: yes_label, 0: no_label})


def bucketize_scores(
    score: Column,
    buckets: Mapping[tuple[float, float], str],
    default: str | None = None,
) -> Column:
    """Label a score by the inclusive range containing it, or ``default`` if null or unmatched."""
    labels = (
        F.when(score.between(low, high), label)
        for (low, high), label in buckets.items()
    )
    return F.coalesce(*labels, F.lit(default))
