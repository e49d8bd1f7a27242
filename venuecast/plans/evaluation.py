"""Queries that score the visit history with the stored model and evaluate the predictions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from venuecast.jobs import modelling
from venuecast.model import backtest, importance, scoring
from venuecast.model.classifier import Classifier
from venuecast.operators import metrics
from venuecast.plans.inputs import (
    split_visits_at_cutoff,
    read_catalogue,
    load_stored_model,
)
from venuecast.session import make_scratch_path
from venuecast.sources.tables import load, get_table_path


def score_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted establishment and the probability of the true label for each visit."""
    return _score_visits(spark, data_dir, scoring.PREDICTION_COLUMNS, ["txn_id"])


def label_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rank of each visit's true establishment by model score."""
    return _score_visits(spark, data_dir, scoring.LABEL_RANK_COLUMNS, ["txn_id"])


def evaluate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the evaluation job and return accuracy, NDCG and the release gate result."""
    history_path = get_table_path(data_dir, "visit_history")
    model_path = get_table_path(data_dir, "model_weights")
    return modelling.evaluate(
        spark, history_path, model_path, make_scratch_path(spark, "evaluation")
    )


def ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, recall, hit rate, precision, NDCG, mean reciprocal rank and log loss."""
    return metrics.ranking_metrics(
        _score_visits(spark, data_dir, scoring.RANK_AND_PROBABILITY_COLUMNS)
    )


def metrics_by_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ranking metrics by city, segment and month."""
    inputs, classifier = _load_inputs_and_classifier(spark, data_dir)
    return metrics.metrics_by_slice(
        scoring.score(
            metrics.with_month(inputs), classifier, ["label_rank"], metrics.SLICES
        )
    )


def constrained_replay_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count top-5 hits per city, with and without the city and opening hours filter."""
    visits = load(spark, data_dir, "visit_history")
    return backtest.replay_visits(
        load_stored_model(spark, data_dir), visits, read_catalogue(spark, data_dir)
    )


def popularity_baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the popularity baseline a model must beat, fitting on earlier visits and evaluating on later ones."""
    train_visits, test_visits = split_visits_at_cutoff(spark, data_dir)
    return metrics.popularity_backtest(
        train_visits, test_visits.where(isnotnull("hora_inicio"))
    )


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the model's input features by the increase in loss when each is permuted."""
    return importance.permutation_importance(
        *_load_inputs_and_classifier(spark, data_dir)
    )


def gradient_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the sensitivity of the model's loss to each numeric input."""
    return importance.gradient_importance(*_load_inputs_and_classifier(spark, data_dir))


def _load_inputs_and_classifier(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Classifier]:
    model = load_stored_model(spark, data_dir)
    return model.prepare(load(spark, data_dir, "visit_history")), model.classifier


def _score_visits(
    spark: SparkSession, data_dir: str, outputs: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    return scoring.score(*_load_inputs_and_classifier(spark, data_dir), outputs, keep)
