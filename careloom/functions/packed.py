"""Parse packed observations, such as ``!!5085=120!! ## !!6174=832!! ## !!6174=6171!!``.

An entry consists of ``!!``, a concept ID, ``=`` and a value terminated by the next ``!!``. Concepts
can repeat, free text is not escaped and strings may be truncated, so searching the raw string gives
false positives. ``normalize_entries`` therefore scans it once, left to right, and keeps only the
entries: ``!!5085=120!!6174=832!!6174=6171!!``. No value contains ``!!`` or ends in ``!``, so a
substring search on the normalised form is exact.

The other functions read the normalised form from the ``answers`` column. Unlike a map of arrays, it
needs no higher-order functions, which keeps wide projections inside whole-stage code generation.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from careloom.codes import NO, YES
from careloom.functions.dates import parse_iso_date
from careloom.functions.decode import decode_codes, tristate_flag
from careloom.functions.literals import literal
from careloom.functions.numbers import DECIMAL_PATTERN, round_to_int

ANSWERS_COLUMN = "answers"
SEPARATOR = " ## "
# Matches up to the next "!!". Possessive quantifiers never backtrack, so long notes take linear time.
VALUE_PATTERN = "[^!]*+(?:![^!]++)*+"
ENTRY_PATTERN = "!!([1-9][0-9]{0,8}+=" + VALUE_PATTERN + ")!!"


def entry(concept: Column, value: Column) -> Column:
    """Format a concept and value as a packed entry. Returns null if the value is null."""
    return F.concat(F.lit("!!"), concept.cast("string"), F.lit("="), value, F.lit("!!"))


def entries(packed_col: Column | str) -> Column:
    """Extract the ``concept=value`` entries from a raw packed string, in order."""
    return F.regexp_extract_all(packed_col, F.lit(ENTRY_PATTERN))


def normalize_entries(packed_col: Column | str) -> Column:
    """Strip everything but the entries from a raw packed string. Null is treated as empty."""
    return F.concat_ws("!!", F.lit(""), entries(packed_col), F.lit(""))


def mentions(packed_col: str, *concepts: int) -> Column:
    """Cheaply check a raw packed string for any of the concepts, with rare false positives."""
    return F.expr(
        " OR ".join(f"contains({packed_col}, '!!{concept}=')" for concept in concepts)
    )


def has_concept(*concepts: int) -> Column:
    """Check whether any of the concepts has an entry, regardless of its value."""
    return mentions(ANSWERS_COLUMN, *concepts)


def has_answer(concept: int, answer: int) -> Column:
    """Check whether ``answer`` is one of the concept's values."""
    return F.contains(ANSWERS_COLUMN, F.lit(f"!!{concept}={answer}!!"))


def first(concept: int) -> Column:
    """Return the concept's first value, or an empty string if the concept is absent."""
    return F.regexp_extract(ANSWERS_COLUMN, _build_value_pattern(concept), 1)


def text(concept: int) -> Column:
    """Concatenate the concept's values in order with ``SEPARATOR``; null if it is absent."""
    values = F.regexp_extract_all(ANSWERS_COLUMN, F.lit(_build_value_pattern(concept)))
    return F.when(has_concept(concept), F.array_join(values, SEPARATOR))


def number(concept: int) -> Column:
    """Parse the concept's first value as a double; null unless it is a plain decimal."""
    digits = F.regexp_extract(
        ANSWERS_COLUMN, f"!!{concept}=(?:({DECIMAL_PATTERN})!!)?", 1
    )
    return F.nullif(digits, F.lit("")).cast("double")


def extract_integer(concept: int) -> Column:
    """Parse the concept's first value as a number and round it to an int."""
    return round_to_int(number(concept))


def day(concept: int) -> Column:
    """Parse the concept's first value as a date; null unless it is a valid ISO date."""
    return parse_iso_date(first(concept))


def extract_yes_no(concept: int) -> Column:
    """Return 1 if any of the concept's values is yes, else 0 if any is no, else null."""
    return tristate_flag(has_answer(concept, YES), has_answer(concept, NO))


def decode_priority(rules: Mapping[tuple[int, int], str]) -> Column:
    """Return the label of the first matching ``(concept, answer)`` rule, in ``rules`` order."""
    labels = {
        f"{concept}={answer}": label for (concept, answer), label in rules.items()
    }
    concepts = dict.fromkeys(concept for concept, _ in rules)
    coded_entries = F.regexp_extract_all(
        ANSWERS_COLUMN,
        F.lit(f"!!({_build_alternation_pattern(*concepts)}=[0-9]+)(?=!!)"),
    )
    first_match = F.get(F.array_intersect(literal(list(labels)), coded_entries), 0)
    return F.when(
        mentions(ANSWERS_COLUMN, *concepts), decode_codes(first_match, labels)
    )


def extract_label(concept: int, codebook: Mapping[int, str]) -> Column:
    """Return the label of the first code in ``codebook`` found among the concept's values."""
    return decode_priority(
        {(concept, answer): label for answer, label in codebook.items()}
    )


def _build_alternation_pattern(*concepts: int) -> str:
    return "(?:" + "|".join(map(str, concepts)) + ")"


def _build_value_pattern(concept: int) -> str:
    return f"!!{concept}=({VALUE_PATTERN})"
