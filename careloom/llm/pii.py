"""Finding and redacting personal data by weak supervision.

Patterns propose candidate spans, on which regex, gazetteer and context labelers vote. A first scan
counts each combination of votes and shapes over the whole corpus. There are at most some tens of
thousands, and on their counts expectation-maximisation estimates how reliable each labeler is. The
resulting soft labels train a logistic classifier, which a second scan applies.

Both scans run on built-in functions within the row, so no text and no span is shuffled.
"""

from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careloom.llm.frames import (
    restore_passthrough_columns,
    alias_passthrough_columns,
    text_or_empty,
    with_struct_fields,
)
from careloom.llm.odds import logit, sigmoid
from careloom.llm.pii_kinds import (
    PII_TYPES,
    LABELING_FUNCTIONS,
    SHAPE_FEATURES,
    PiiType,
)
from careloom.llm.spans import (
    find_matches,
    make_finding,
    kind_in_brackets,
    replace_spans,
    normalize_findings,
)
from careloom.llm.weak_supervision import estimate_reliabilities, fit_logistic

MIN_PROBABILITY = 0.6
# The soft label of a candidate on which no labeler votes, such as most dates and most headings.
ABSTAIN_WEIGHT = 0.1
# A kind of which the corpus has no candidates starts from these log-odds.
PRIOR_LOG_ODDS = -1.0


@dataclass(frozen=True)
class SpanClassifier:
    """The estimated reliability of each labeler, and each kind's weights for its evidence."""

    reliabilities: dict[str, float]
    weights: dict[str, list[float]]

    def probability(self, kind: PiiType, match: Column) -> Column:
        """How likely a candidate is to be personal data."""
        terms = (
            weight * x
            for weight, x in zip(self.weights[kind.name], _build_features(kind, match))
        )
        return 1 / (1 + F.exp(-sum(terms)))


def fit_classifier(docs: DataFrame, *, text_col: str = "text") -> SpanClassifier:
    """Learn from all candidates in all documents. Without any, every labeler is trusted alike."""

    def describe(kind: PiiType, match: Column) -> Column:
        return F.array(F.lit(PII_TYPES.index(kind)), *_build_features(kind, match))

    candidates = docs.select(
        F.explode(_extract_candidates(text_or_empty(text_col), describe)).alias(
            "evidence"
        )
    )
    counted = [
        (count, *evidence)
        for evidence, count in candidates.groupBy(1).count().collect()
    ]
    table = np.array(counted, float).reshape(
        -1, 2 + len(LABELING_FUNCTIONS) + len(SHAPE_FEATURES)
    )
    counts = table[:, 0]
    kinds = np.eye(len(PII_TYPES))[table[:, 1].astype(int)]
    votes, shapes = np.hsplit(table[:, 2:], [len(LABELING_FUNCTIONS)])

    reliabilities = estimate_reliabilities(votes, counts)
    soft_labels = np.where(
        votes.any(axis=1), sigmoid(votes @ logit(reliabilities)), ABSTAIN_WEIGHT
    )
    shape_prior = np.tile(
        np.eye(len(SHAPE_FEATURES))[0] * PRIOR_LOG_ODDS, len(PII_TYPES)
    )
    by_kind = (kinds[:, :, None] * shapes[:, None, :]).reshape(
        len(table), len(shape_prior)
    )
    prior = np.concatenate([logit(reliabilities), shape_prior])
    weights = fit_logistic(np.hstack([votes, by_kind]), soft_labels, counts, prior)
    shared = weights[: len(LABELING_FUNCTIONS)]
    own = weights[len(LABELING_FUNCTIONS) :].reshape(len(PII_TYPES), -1)
    return SpanClassifier(
        dict(zip(LABELING_FUNCTIONS, reliabilities.tolist())),
        {
            kind.name: [*shared.tolist(), *row.tolist()]
            for kind, row in zip(PII_TYPES, own)
        },
    )


def find_personal_data(
    docs: DataFrame,
    classifier: SpanClassifier | None = None,
    *,
    text_col: str = "text",
    min_probability: float = MIN_PROBABILITY,
) -> DataFrame:
    """Add each text's ``pii_spans``: ``start``, ``end``, ``kind``, ``base`` and ``score``.

    Well-formed email addresses, IPv4 addresses, card numbers and international telephone numbers
    are ``base`` spans, and always reported. Any other candidate is reported if its score reaches
    ``min_probability`` and it does not lie within an earlier span. Spans are in order of start,
    then of kind, and may overlap. A null or empty text has none.

    Args:
        classifier: One fitted earlier; by default it is fitted to ``docs``.
    """
    classifier = classifier or fit_classifier(docs, text_col=text_col)

    def assess(kind: PiiType, match: Column) -> Column:
        base = kind.well_formed(match["value"]) if kind.base else F.lit(False)
        score = classifier.probability(kind, match)
        return make_finding(match, PII_TYPES.index(kind), F.lit(kind.name), base, score)

    accepted = F.filter(
        _extract_candidates(text_or_empty(text_col), assess),
        lambda span: span["base"] | (span["score"] >= min_probability),
    )
    return with_struct_fields(
        docs, F.struct(normalize_findings(accepted).alias("pii_spans"))
    )


def redact_personal_data(
    docs: DataFrame,
    classifier: SpanClassifier | None = None,
    *,
    text_col: str = "text",
    min_probability: float = MIN_PROBABILITY,
) -> DataFrame:
    """Replace what :func:`find_personal_data` finds by its kind, such as ``[EMAIL]``.

    Overlapping spans become one. All rows and columns stay, and a null text stays null.
    """
    rows = alias_passthrough_columns(docs, text=F.col(text_col))
    found = find_personal_data(rows, classifier, min_probability=min_probability)
    redacted = replace_spans(F.col("text"), F.col("pii_spans"), kind_in_brackets)
    return restore_passthrough_columns(found, docs, changes={text_col: redacted})


def _build_features(kind: PiiType, match: Column) -> list[Column]:
    votes = [labeler(kind, match) for labeler in LABELING_FUNCTIONS.values()]
    return [*votes, *(shape(match).cast("int") for shape in SHAPE_FEATURES.values())]


def _extract_candidates(
    text: Column, describe: Callable[[PiiType, Column], Column]
) -> Column:
    """A description of each match of each kind. Kinds with one hint share the test for it."""

    def of_kind(kind: PiiType) -> Column:
        return F.transform(
            find_matches(text, kind.pattern), lambda match: describe(kind, match)
        )

    by_hint = defaultdict(list)
    for kind in PII_TYPES:
        by_hint[kind.hint].append(of_kind(kind))
    return F.concat(
        *(
            F.when(text.rlike(hint), F.concat(*described)).otherwise(F.array())
            for hint, described in by_hint.items()
        )
    )
