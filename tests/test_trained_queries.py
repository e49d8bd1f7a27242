"""Tests for the training queries on the test visit history, evaluated on held-out rows."""

import math
import random
from collections import Counter
from datetime import datetime

import pytest

from tests.support import run_sql, make_visit_records, write_parquet
from venuecast import schemas
from venuecast.plans import evaluation, sampling
from venuecast.plans.features_sql import FIT_FEATURES
from venuecast.plans.serving_sql import BUILD_REQUEST_ROWS


def count_establishment_names(data_dir) -> Counter:
    query = "SELECT establecimiento FROM visit_history QUALIFY count(*) OVER (PARTITION BY establecimiento) >= 10"
    return Counter(run_sql(query, data_dir)["establecimiento"].to_pylist())


@pytest.fixture(scope="module")
def habits(tmp_path_factory):
    """Write synthetic tables where member m always visits establishment m % 10, each with a unique chain."""
    data_dir = tmp_path_factory.mktemp("habits")
    rng = random.Random(0)
    # The ranker stops early at its first perfect validation score, which is only meaningful on a large validation set.
    member_ids = [*range(20)] * 400 + [*range(0, 20, 10)] * 200
    overrides = [
        {
            "id_persona": member_id,
            "hora_inicio": datetime(2024, rng.randint(1, 12), rng.randint(1, 28), 13),
            "cadena": f"chain {member_id % 10}",
            "establecimiento": f"place {member_id % 10}",
        }
        for member_id in member_ids
    ]
    defaults = {"received_at": datetime(2025, 1, 1), "hora": 13, "k": 1}
    cities = [*["Alba"] * 20, "Elsewhere"]
    requests = [
        {"request_id": i, "id_persona": i, "ciudad": city, **defaults}
        for i, city in enumerate(cities)
    ]
    closed_at_noon = [{"establecimiento": "place 9", "open_hour": 18, "close_hour": 23}]
    write_parquet(
        data_dir / "visit_history.parquet",
        make_visit_records(overrides),
        schemas.VISITS,
    )
    write_parquet(data_dir / "rec_requests.parquet", requests, schemas.REQUESTS)
    write_parquet(
        data_dir / "opening_hours.parquet", closed_at_noon, schemas.OPENING_HOURS
    )
    return str(data_dir)


def test_stratified_split_preserves_proportions_of_frequent_classes(spark, tiny):
    split_pdf = sampling.split_stratified(spark, tiny).toPandas()
    class_counts = count_establishment_names(tiny)
    assert Counter(split_pdf["establecimiento"]) == class_counts
    train_counts = Counter(
        split_pdf.loc[split_pdf["split"] == "train", "establecimiento"]
    )
    assert all(
        abs(train_counts[name] - 0.7 * n) < 1 for name, n in class_counts.items()
    )


def test_feature_importance_covers_saved_model_inputs(spark, tiny):
    permutation_pdf = (
        evaluation.permutation_importance(spark, tiny).toPandas().sort_values("rank")
    )
    assert (
        list(permutation_pdf["rank"]) == list(range(1, 9))
        and permutation_pdf["importance"].is_monotonic_decreasing
    )
    gradient_pdf = evaluation.gradient_importance(spark, tiny).toPandas()
    assert len(gradient_pdf) == 5 and set(gradient_pdf["feature"]) < set(
        permutation_pdf["feature"]
    )
    assert (gradient_pdf["mean_abs_gradient"] > gradient_pdf["importance"]).all() and (
        gradient_pdf["importance"] > 0
    ).all()
