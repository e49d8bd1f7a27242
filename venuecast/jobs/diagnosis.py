"""Diagnostics job for a saved model: ranking quality, feature importance and comparison with a popularity baseline."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from venuecast import schemas
from venuecast.core.staging import materialize
from venuecast.model.backtest import backtest_serving, replay_visits
from venuecast.model.bundle import Model
from venuecast.model.importance import gradient_importance, permutation_importance
from venuecast.model.recommender import Recommender
from venuecast.model.scoring import RANK_AND_PROBABILITY_COLUMNS, score
from venuecast.operators import metrics
from venuecast.operators.catalogue import infer_home_cities, with_opening_hours
from venuecast.operators.sampling import split_at
from venuecast.sources import files
from venuecast.sources.snapshots import SnapshotStore
from venuecast.sources.tables import read_table


def diagnose(
    spark: SparkSession, history: str, model: str, hours: str, since: str, output: str
) -> dict[str, DataFrame]:
    """Evaluate a model on visits on or after the date `since`, and write the reports as one new snapshot.

    Earlier visits simulate the history available at serving time. To avoid data leakage, train only on those visits.

    - `metrics` and `slices`: the ranking metrics, overall and by city, segment and month.
    - `permutation_importance` and `gradient_importance`: the features that the model depends on.
    - `filter_replay`: the impact of the city and hour filter.
    - `serving_backtest`: how often an answered request recommends the establishment that was actually visited.
    - `popularity_baseline`: the performance of ranking by earlier visit counts, which the model must beat.
    """
    loaded_model = Model.load(spark, model)
    opening_hours = read_table(spark, hours, schemas.OPENING_HOURS)
    past_visits, remaining_visits = split_at(
        read_table(spark, history, schemas.VISITS), since
    )
    holdout_visits = remaining_visits.where(isnotnull("hora_inicio"))
    catalogue = materialize(
        with_opening_hours(infer_home_cities(past_visits), opening_hours)
    )
    recommender = Recommender.load(
        loaded_model, past_visits, opening_hours, catalogue=catalogue
    )

    features = loaded_model.prepare(holdout_visits)
    classifier = loaded_model.classifier
    ranked = materialize(
        score(
            metrics.with_month(features),
            classifier,
            RANK_AND_PROBABILITY_COLUMNS,
            metrics.SLICES,
        )
    )
    report_builders: dict[str, Callable[[], DataFrame]] = {
        "metrics": partial(metrics.ranking_metrics, ranked),
        "slices": partial(metrics.metrics_by_slice, ranked),
        "permutation_importance": partial(permutation_importance, features, classifier),
        "gradient_importance": partial(gradient_importance, features, classifier),
        "filter_replay": partial(
            replay_visits, loaded_model, holdout_visits, catalogue
        ),
        "serving_backtest": partial(backtest_serving, recommender, holdout_visits),
        "popularity_baseline": partial(
            metrics.popularity_backtest, past_visits, holdout_visits
        ),
    }
    with SnapshotStore(spark, output).new_version() as snapshot_dir:
        return files.write_tables(spark, snapshot_dir, report_builders)
