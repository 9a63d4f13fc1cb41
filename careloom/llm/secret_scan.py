"""Finding credentials in texts: by their form, and by their randomness.

Every long run of symbols is a candidate, and so is each long part between its separators, since a
key often follows a readable prefix or path. A candidate is tested against the hypothesis that it
was drawn at random from its encoding's alphabet. The Benjamini-Hochberg procedure then dismisses
those that are discovered to have structure, and the rest are reported. So of the dismissed strings
at most the chosen share is expected to be a random key, however many are tested. The tests gain
power with length, so each encoding and each doubling of length gets a cut-off of its own.

A first scan counts the p-values of the whole corpus into a histogram of fixed size, and a second
applies the cut-offs. Both run on built-in functions within the row, and no text is shuffled.
"""

from collections.abc import Callable, Mapping
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from careloom.llm.frames import (
    restore_passthrough_columns,
    alias_passthrough_columns,
    text_or_empty,
    with_struct_fields,
)
from careloom.llm.randomness import combined_p_value, infer_encoding
from careloom.llm.spans import (
    find_matches,
    make_finding,
    kind_in_brackets,
    let,
    replace_spans,
    normalize_findings,
)

FALSE_DISCOVERY_RATE = 0.05
# A p-value is rounded up to one of this many steps for each power of ten.
STEPS_PER_DECADE, SMALLEST_P = 10, 1e-15

SECRET_NAME_PATTERN = "password|passwd|secret|token|api_?key"
ASSIGNMENT_PATTERN = (
    rf"""(?i)({SECRET_NAME_PATTERN})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)
# The forms that are reported whatever the tests say, each with the check that a match must pass.
SECRET_FORMATS: dict[str, tuple[str, Callable[[Column], Column]]] = {
    "assign": (
        ASSIGNMENT_PATTERN,
        lambda value: F.length(F.regexp_extract(value, ASSIGNMENT_PATTERN, 2)) >= 6,
    ),
    "access": ("AKIA[A-Z0-9]{16,}", F.isnotnull),
    "hex": ("[0-9a-f]{24,}", F.isnotnull),
}
CANDIDATE_PATTERN = "(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}"
SEGMENT_PATTERN = "(?<![A-Za-z0-9])(?!^[A-Za-z0-9]++$)[A-Za-z0-9]{20,}"
# Numbers, and words in one case, are in no encoding.
PLAIN_TEXT_PATTERN = "^[^A-Za-z]++$|^[A-Z]?[^A-Z0-9]++$|^[^a-z0-9]++$"


def calibrate_cutoffs(
    docs: DataFrame, *, text_col: str = "text", rate: float = FALSE_DISCOVERY_RATE
) -> dict[str, float]:
    """For each encoding and class of length, the p-value up to which a candidate is dismissed.

    It is the largest ``p`` at which, of ``m`` candidates, at least ``m * p / rate`` lie at or below
    ``p``, and 0 if there is none.
    """
    histogram = (
        docs.select(F.inline(_score_candidates(text_or_empty(text_col))))
        .groupBy("stratum", "p")
        .count()
    )
    stratum = Window.partitionBy("stratum")
    share = F.sum("count").over(stratum.orderBy("p")) / F.sum("count").over(stratum)
    passing = histogram.withColumn(
        "p", F.when(F.col("p") <= rate * share, F.col("p")).otherwise(0)
    )
    return dict(passing.groupBy("stratum").max("p").collect())


def find_secrets(
    docs: DataFrame,
    cutoffs: Mapping[str, float] | None = None,
    *,
    text_col: str = "text",
    rate: float = FALSE_DISCOVERY_RATE,
) -> DataFrame:
    """Add each text's ``secret_spans``: ``start``, ``end``, ``kind``, ``base`` and ``score``.

    The ``base`` spans are assignments of six or more characters to a password, secret, token or
    key (``assign``), cloud access key ids (``access``) and 24 or more hex digits (``hex``). The
    others are strings of 20 or more symbols that pass for random and lie within no earlier span.
    Their kind is ``random_`` and the encoding, and their score the p-value. Spans are in order of
    start, then of kind, and may overlap. A null or empty text has none.

    Args:
        cutoffs: From :func:`calibrate`; by default from ``docs``. A missing one is ``rate``.
    """
    cutoffs = (
        calibrate_cutoffs(docs, text_col=text_col, rate=rate)
        if cutoffs is None
        else cutoffs
    )
    cutoff_of = F.create_map(*map(F.lit, chain(*cutoffs.items()))).cast(
        "map<string, double>"
    )
    text = text_or_empty(text_col)

    def of_form(rank: int, kind: str) -> Column:
        pattern, passes = SECRET_FORMATS[kind]
        return F.transform(
            F.filter(find_matches(text, pattern), lambda match: passes(match["value"])),
            lambda match: make_finding(
                match, rank, F.lit(kind), F.lit(True), F.lit(1.0)
            ),
        )

    def passes_for_random(tested: Column) -> Column:
        return tested["p"] > F.ifnull(cutoff_of[tested["stratum"]], F.lit(rate))

    def report(tested: Column) -> Column:
        # A whole run sorts before its first part, which is then left out.
        rank = len(SECRET_FORMATS) + tested["is_part"].cast("int")
        return make_finding(tested, rank, tested["kind"], F.lit(False), tested["p"])

    random = F.transform(F.filter(_score_candidates(text), passes_for_random), report)
    findings = F.concat(
        *(of_form(rank, kind) for rank, kind in enumerate(SECRET_FORMATS)), random
    )
    return with_struct_fields(
        docs, F.struct(normalize_findings(findings).alias("secret_spans"))
    )


def redact_secrets(
    docs: DataFrame,
    cutoffs: Mapping[str, float] | None = None,
    *,
    text_col: str = "text",
    rate: float = FALSE_DISCOVERY_RATE,
) -> DataFrame:
    """Replace what :func:`find_secrets` finds by its kind, such as ``[HEX]``.

    Overlapping spans become one. All rows and columns stay, and a null text stays null.
    """
    found = find_secrets(
        alias_passthrough_columns(docs, text=F.col(text_col)), cutoffs, rate=rate
    )
    redacted = replace_spans(F.col("text"), F.col("secret_spans"), kind_in_brackets)
    return restore_passthrough_columns(found, docs, changes={text_col: redacted})


def _score_candidates(text: Column) -> Column:
    """The span, ``kind``, ``stratum`` and rounded p-value of each candidate with an encoding."""

    def test(match: Column, encoding: Column) -> Column:
        p = F.greatest(
            combined_p_value(match["value"], encoding["alphabet"]), F.lit(SMALLEST_P)
        )
        length_class = F.floor(F.log2(F.length(match["value"])))
        result = F.struct(
            match["start"].alias("start"),
            match["end"].alias("end"),
            match["is_part"].alias("is_part"),
            F.concat(F.lit("random_"), encoding["name"]).alias("kind"),
            F.concat_ws(":", encoding["name"], length_class).alias("stratum"),
            F.pow(10, F.ceil(STEPS_PER_DECADE * F.log10(p)) / STEPS_PER_DECADE).alias(
                "p"
            ),
        )
        return F.when(encoding.isNotNull(), result)

    def test_if_encoded(match: Column) -> Column:
        encoding = F.when(
            ~match["value"].rlike(PLAIN_TEXT_PATTERN), infer_encoding(match["value"])
        )
        return let(encoding, lambda encoding: test(match, encoding))

    return F.array_compact(F.transform(_extract_candidates(text), test_if_encoded))


def _extract_candidates(text: Column) -> Column:
    """The span and ``value`` of each long run of symbols, and of each long part of one."""

    def placed(match: Column, origin: Column, is_part: bool) -> Column:
        return F.struct(
            (origin + match["start"]).alias("start"),
            (origin + match["end"]).alias("end"),
            match["value"].alias("value"),
            F.lit(is_part).alias("is_part"),
        )

    def with_parts(run: Column) -> Column:
        parts = find_matches(run["value"], SEGMENT_PATTERN)
        parts = F.transform(parts, lambda part: placed(part, run["start"], True))
        return F.concat(F.array(placed(run, F.lit(0), False)), parts)

    return F.flatten(F.transform(find_matches(text, CANDIDATE_PATTERN), with_parts))
