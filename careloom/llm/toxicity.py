"""Toxicity scoring using ordinal regression on word and stem features.

Spark joins a bounded sample of labels to the documents and selects the features associated with
toxic texts. The model is fitted on those features, then broadcast to score all texts.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careloom.llm.arrays import hash_strings, group_values_by_row
from careloom.llm.frames import sample_by_hash, text_or_empty, with_struct_fields
from careloom.llm.ordinal import OrdinalModel, SparseRows, fit_ordinal
from careloom.llm.words import ALPHANUMERIC, TokenizedTexts
from careloom.llm.workers import make_arrow_udf, prepare_workers
from careloom.storage.scratch import materialize

SAMPLE_ROWS = 30_000
MAX_FEATURES = 5_000
# Critical value of the G-test at the 1% significance level.
MIN_G_STATISTIC = 6.63
L2_PENALTY = 1.0
# Each word also yields its 4- and 6-byte prefixes as stems, so that inflections share features.
STEM_BYTES = (4, 6)
# A feature is an abuse marker if it is at least this many times more likely in toxic texts.
MARKER_RATIO = 30

SCORE_SCHEMA = (
    "severity double, grade int, grade_probabilities array<double>,"
    " toxic_probability double, toxic boolean"
)


@dataclass(frozen=True)
class TrainingSet:
    """The selected ``features`` with the sample's feature matrix and grades (0 is non-toxic)."""

    features: pa.Int64Array
    matrix: SparseRows
    grades: np.ndarray

    def graded_by_markers(self, levels: int) -> "TrainingSet":
        """Derive ordinal grades up to ``levels`` when only binary labels are available.

        Toxic texts are ranked by abuse marker frequency and split into quantile bins, equally sized
        as far as ties allow. Non-toxic texts keep grade 0.
        """
        is_toxic = self.grades > 0
        if not is_toxic.any():
            return self
        presence = replace(
            self.matrix, values=np.ones(len(self.matrix.rows))
        ).transposed()
        non_toxic_rate = (presence.times(~is_toxic) + 0.5) / ((~is_toxic).sum() + 1)
        is_marker = (
            presence.times(is_toxic) / is_toxic.sum() >= MARKER_RATIO * non_toxic_rate
        )
        marker_scores = self.matrix.times(is_marker)[is_toxic]
        bins = np.searchsorted(
            np.quantile(marker_scores, np.arange(1, levels) / levels), marker_scores
        )
        grades = np.zeros_like(self.grades)
        grades[is_toxic] = 1 + np.unique(bins, return_inverse=True)[1]
        return replace(self, grades=grades)

    def fit(self, penalty: float = L2_PENALTY) -> "ToxicityModel":
        """Fit a model to the grades. With no toxic examples, it predicts every text as non-toxic."""
        return ToxicityModel(
            self.features, fit_ordinal(self.matrix, self.grades, penalty)
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Feature hashes and the ordinal regression fitted on those features."""

    features: pa.Int64Array
    regression: OrdinalModel


def build_training_set(
    docs: DataFrame,
    labels: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    grade_col: str = "toxic",
    sample_rows: int = SAMPLE_ROWS,
    max_features: int = MAX_FEATURES,
) -> TrainingSet:
    """Collect up to ``sample_rows`` labelled texts, with up to ``max_features`` features.

    Grades are small non-negative integers. Labels with no grade or no matching document are
    ignored. Identical texts are deduplicated, keeping the highest grade, so that heavily duplicated
    texts do not bias the model.
    """
    spark = docs.sparkSession
    grades_df = labels.select(
        F.col(id_col).alias("id"), F.col(grade_col).cast("int").alias("grade")
    )
    sampled_grades_df = sample_by_hash(
        grades_df.where("id IS NOT NULL AND grade >= 0"), sample_rows, "id"
    )
    texts_df = docs.select(
        F.col(id_col).alias("id"), text_or_empty(text_col).alias("text")
    )
    sample_df = texts_df.join(F.broadcast(sampled_grades_df), "id")
    sample_df = materialize(
        sample_df.groupBy("text").agg(F.max("grade").alias("grade")), "toxicity-sample"
    )
    features = _select_features(sample_df, max_features)

    def featurize_batch(texts: pa.Array) -> dict:
        matrix = _build_feature_matrix(texts, features)
        return {
            "columns": group_values_by_row(matrix.rows, matrix.columns, len(texts)),
            "values": group_values_by_row(matrix.rows, matrix.values, len(texts)),
        }

    featurize_udf = make_arrow_udf(
        spark, featurize_batch, "columns array<long>, values array<double>"
    )
    table = with_struct_fields(sample_df, featurize_udf("text")).drop("text").toArrow()
    grades, columns, values = (column.combine_chunks() for column in table.columns)
    coo_arrays = (pc.list_parent_indices(columns), columns.flatten(), values.flatten())
    matrix = SparseRows(
        *(array.to_numpy() for array in coo_arrays), (len(table), len(features))
    )
    return TrainingSet(features, matrix, grades.to_numpy())


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, *, text_col: str = "text"
) -> DataFrame:
    """Add each text's expected ``severity``, median ``grade`` and ``grade_probabilities``.

    ``toxic_probability`` is the probability of a grade above 0, and ``toxic`` is true if it exceeds
    0.5. Null and empty texts get the lowest possible score.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(model)

    def score_batch(texts: pa.Array) -> dict:
        exceedance = model_bc.value.regression.exceedance(
            _build_feature_matrix(texts, model_bc.value.features)
        )
        return {
            "severity": exceedance.sum(axis=1),
            "grade": (exceedance > 0.5).sum(axis=1, dtype=np.int32),
            "grade_probabilities": pa.array(
                list(-np.diff(exceedance, prepend=1, append=0))
            ),
            "toxic_probability": exceedance[:, 0],
            "toxic": exceedance[:, 0] > 0.5,
        }

    return with_struct_fields(
        docs, make_arrow_udf(docs.sparkSession, score_batch, SCORE_SCHEMA)(text_col)
    )


def _select_features(sample_df: DataFrame, max_features: int) -> pa.Int64Array:
    """Select features that more than double the odds of toxicity, by descending G statistic."""

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_toxic = batch["grade"].to_numpy() > 0
            for rows, codes, hashes in _iter_token_encodings(batch["text"]):
                pairs = np.unique(rows << 32 | codes, return_counts=True)[0]
                codes = pairs & 0xFFFFFFFF
                n_toxic = np.bincount(
                    codes[is_toxic[pairs >> 32]], minlength=len(hashes)
                )
                yield pa.record_batch(
                    {"feature": hashes, "n": np.bincount(codes), "k": n_toxic}
                )

    prepare_workers(sample_df.sparkSession)
    base_rate = sample_df.agg(
        F.expr("(count_if(grade > 0) + 0.5D) / (count(*) + 1)")
    ).first()[0]
    counts_by_feature = sample_df.mapInArrow(
        count_features, "feature long, n long, k long"
    ).groupBy("feature")
    n, k = F.col("n"), F.col("k")
    llr = k * F.log(k / n / base_rate) + (n - k) * F.zeroifnull(
        F.log((n - k) / n / (1 - base_rate))
    )
    top_features_df = (
        counts_by_feature.agg(F.sum("n").alias("n"), F.sum("k").alias("k"))
        .where(
            (k >= 2)
            & (k * (1 - base_rate) > 2 * (n - k) * base_rate)
            & (2 * llr > MIN_G_STATISTIC)
        )
        .orderBy(llr.desc(), "feature")
        .limit(max_features)
    )
    return top_features_df.toArrow()["feature"].combine_chunks()


def _build_feature_matrix(texts: pa.Array, features: pa.Int64Array) -> SparseRows:
    """Build a sparse term-frequency matrix, scaled as ``log2(1 + count)``."""
    pairs = []
    for rows, codes, hashes in _iter_token_encodings(texts):
        columns = pc.index_in(hashes, features).fill_null(-1).to_numpy()[codes]
        pairs.append(rows[columns >= 0] << 32 | columns[columns >= 0])
    pairs, counts = np.unique(np.concatenate(pairs), return_counts=True)
    shape = (len(texts), len(features))
    return SparseRows(pairs >> 32, pairs & 0xFFFFFFFF, np.log2(1 + counts), shape)


def _iter_token_encodings(
    texts: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield token rows, token codes and vocabulary hashes for whole words and each stem length."""
    words = TokenizedTexts(pc.utf8_lower(texts), ALPHANUMERIC).words()
    rows = words.rows
    yield rows, words.codes, hash_strings(words.vocabulary).view(np.int64)
    for length in STEM_BYTES:
        stems = pc.binary_slice(words.vocabulary, 0, length).dictionary_encode()
        hashes = hash_strings(stems.dictionary, seed=length).view(np.int64)
        yield rows, stems.indices.to_numpy()[words.codes], hashes
