"""Predict missed appointments so that outreach can start in advance."""

import logging
from dataclasses import dataclass
from datetime import date
from uuid import uuid4

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careloom.codes import HIGH_VIRAL_LOAD_THRESHOLD
from careloom.functions.clinical import GRACE_DAYS
from careloom.functions.literals import sql
from careloom.operators.reduce import VISIT_ORDER, deduplicate_visits
from careloom.operators.shaping import create_constant_df
from careloom.operators.skew import salted_join
from careloom.operators.timelines import (
    Timelines,
    next_value,
    previous_value,
    running_count,
)
from careloom.settings import start_of_day
from careloom.sources.catalog import Sources
from careloom.storage.scratch import materialize
from careloom.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

GRACE_INTERVAL = f"INTERVAL {GRACE_DAYS} DAYS"
# Each condition becomes a running count per patient, up to and including the current visit.
HISTORY_CONDITIONS = {
    "visits": "true",
    "late_returns": f"encounter_datetime > was_due + {GRACE_INTERVAL}",
    "good_ratings": "upper(cur_arv_adherence) = 'GOOD'",
    "fair_ratings": "upper(cur_arv_adherence) = 'FAIR'",
    "poor_ratings": "upper(cur_arv_adherence) = 'POOR'",
}
# All features are known at booking time. Nulls are imputed as 0. Ratios are smoothed by adding
# two visits to the denominator, so that a short history carries less weight than a long one.
FEATURE_EXPRESSIONS = {
    "male": "upper(gender) = 'M'",
    "young_adult": "datediff(encounter_datetime, birthdate) / 365.25 BETWEEN 15 AND 30",
    "short_supply": "datediff(rtc_date, encounter_datetime) < 45",
    "later_line": "cur_arv_line > 1",
    "high_viral_load": f"vl_1 >= {HIGH_VIRAL_LOAD_THRESHOLD}",
    "came_late": HISTORY_CONDITIONS["late_returns"],
    "rated_fair": HISTORY_CONDITIONS["fair_ratings"],
    "rated_poor": HISTORY_CONDITIONS["poor_ratings"],
    "late_share": "late_returns / (visits + 2)",
    "good_share": "good_ratings / (visits + 2)",
    "fair_share": "fair_ratings / (visits + 2)",
    "poor_share": "poor_ratings / (visits + 2)",
}
REG_PARAM = 0.02


@dataclass(frozen=True)
class TrainScoreSplit:
    """Cutoff dates that split appointments into training and scoring sets.

    Attributes:
        train_due_before: Appointments due before this date form the training set.
        score_made_from: Appointments booked on or after this date are scored. This should be over
            four weeks after ``train_due_before``, so that no scored visit leaks into a training label.
        outcome_known_before: Appointments due on or after this date cannot be labelled yet.
    """

    train_due_before: date = date(2022, 9, 1)
    score_made_from: date = date(2022, 10, 1)
    outcome_known_before: date = date(2023, 4, 1)


def appointments(sources: Sources) -> DataFrame:
    """Return clinical visits that booked a return, with ``features`` and the ``missed`` label."""
    hot_keys = sources.hot("hiv_summary")
    visits = deduplicate_visits(
        sources["hiv_summary"].where("is_clinical_encounter = 1"),
        ["rtc_date", "cur_arv_adherence", "cur_arv_line", "vl_1"],
    )
    # A duplicate form with the same timestamp does not count as a return visit.
    distinct_visit_time = F.expr(
        "if(encounter_datetime = seen_before, NULL, encounter_datetime)"
    )
    histories = (
        Timelines.of(visits, hot_keys)
        .running(
            VISIT_ORDER,
            seen_before=previous_value("encounter_datetime"),
            was_due=previous_value("rtc_date"),
        )
        .running(
            VISIT_ORDER,
            returned_at=next_value(distinct_visit_time),
            **{
                name: running_count(F.expr(condition))
                for name, condition in HISTORY_CONDITIONS.items()
            },
        )
        .rows()
        .where("rtc_date > encounter_datetime")
    )
    persons = sources["person"].select("person_id", "gender", "birthdate")
    features_sql = ", ".join(
        f"coalesce(double({expr}), 0)" for expr in FEATURE_EXPRESSIONS.values()
    )
    return salted_join(
        histories, persons, "person_id", hot_keys, "left", ["encounter_id"]
    ).selectExpr(
        "encounter_id",
        "person_id",
        "encounter_datetime",
        "rtc_date",
        f"if(returned_at <= rtc_date + {GRACE_INTERVAL}, 0, 1) AS missed",
        f"array({features_sql}) AS features",
    )


def train_model(training_df: DataFrame, model_dir: str) -> None:
    """Fit a logistic regression and save it to ``model_dir``.

    One example of each class with all-zero features is added as a prior, so that the fit is
    defined even if the training set is empty or contains a single class.
    """
    zero_features = [0.0] * len(FEATURE_EXPRESSIONS)
    prior = create_constant_df(
        training_df.sparkSession,
        [(0, zero_features), (1, zero_features)],
        "missed, features",
    )
    estimator = LogisticRegression(labelCol="missed", regParam=REG_PARAM, tol=1e-4)
    estimator.fit(
        _vectorize_features(training_df.select(*prior.columns).unionByName(prior))
    ).save(model_dir)


def score(df: DataFrame, model_dir: str) -> DataFrame:
    """Add ``risk``, the saved model's predicted probability that the appointment is missed."""
    predictions = LogisticRegressionModel.load(model_dir).transform(
        _vectorize_features(df)
    )
    return predictions.withColumn("risk", vector_to_array(F.col("probability"))[1])


def area_under_roc(predictions: DataFrame) -> float:
    """Return the ROC AUC of ``risk`` against ``missed``: 0.5 is chance and 1 is perfect."""
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="risk", labelCol="missed"
    )
    return evaluator.evaluate(predictions)


def missed_appointment_model(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    split: TrainScoreSplit = TrainScoreSplit(),
) -> DataFrame:
    """Train on older appointments and publish each newer one's risk of being over 28 days late.

    The ``appointment_model`` table records the saved model's path and its ROC AUC.
    """
    warehouse = Warehouse(spark, target_dir)
    labelled_df = appointments(Sources(spark, source_dir)).where(
        f"rtc_date < {sql(start_of_day(split.outcome_known_before))}"
    )
    labelled_df = materialize(labelled_df, "appointments")

    model_dir = (warehouse.folder / f"models/{uuid4().hex}").path
    train_model(
        labelled_df.where(f"rtc_date < {sql(start_of_day(split.train_due_before))}"),
        model_dir,
    )
    scoring_df = labelled_df.where(
        f"encounter_datetime >= {sql(start_of_day(split.score_made_from))}"
    )
    risk_scores = warehouse.table("appointment_risks").publish(
        score(scoring_df, model_dir).select(
            "encounter_id", "person_id", "rtc_date", "missed", "risk"
        )
    )

    auc = area_under_roc(risk_scores)
    log.info("The model at %s has an area under the ROC curve of %.3f", model_dir, auc)
    metrics_df = create_constant_df(
        spark, [(model_dir, auc)], "model_dir, area_under_roc"
    )
    warehouse.table("appointment_model").publish(metrics_df)
    return risk_scores


def _vectorize_features(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector(F.col("features")))
