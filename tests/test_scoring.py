"""Tests for scores, metrics, recommendations and feature importances using small hand-built networks."""

import math
from dataclasses import replace
from datetime import datetime

import numpy as np
import pytest

from tests.support import configured, table, collect_sorted_tuples, make_visits_df
from venuecast import schemas
from venuecast.core.staging import create_local_df
from venuecast.model.bundle import Model
from venuecast.model.classifier import check_model_size
from venuecast.model.scoring import LABEL_RANK_COLUMNS, PREDICTION_COLUMNS, score
from venuecast.session import MODEL_BYTES
from venuecast.sources.tables import load, get_table_path

CONNECTIONS_SCHEMA = "layer int, from_unit string, to_unit string, weight double"
RANKS_SCHEMA = "n_higher int, n_tied int, label_rank int, label_probability double"


def make_constant_model(spark, block_classes=100, **logits):
    model = Model.from_connections(
        create_local_df(
            spark, [(2, "bias", *entry) for entry in logits.items()], CONNECTIONS_SCHEMA
        )
    )
    network = replace(model.classifier.network, block_classes=block_classes)
    return replace(model, classifier=replace(model.classifier, network=network))


def make_requests_df(spark, *request_params):
    common_fields = {"received_at": datetime(2025, 1, 1), "id_persona": 1}
    records = [
        {"request_id": i, "ciudad": city, "hora": hour, "k": k, **common_fields}
        for i, (city, hour, k) in enumerate(request_params)
    ]
    return table(spark, records, schemas.REQUESTS)


@pytest.fixture(scope="module", params=[2, 100], ids=["class_blocks", "one_piece"])
def town(spark, request):
    """Return a model, visit history and opening hours for three Alba venues and a much higher-scoring one elsewhere."""
    model = make_constant_model(
        spark,
        request.param,
        day=0.0,
        always=math.log(3),
        night=5.0,
        far=2_000.0,
        unvisited=9.0,
    )
    city_by_venue = {
        "day": "Alba",
        "always": "Alba",
        "night": "Alba",
        "far": "Zeta",
        "no class": "Alba",
    }
    history_df = make_visits_df(
        spark,
        [
            {"establecimiento": name, "ciudad": city}
            for name, city in city_by_venue.items()
        ],
    )
    opening_hours = [("day", 10, 22), ("night", 22, 2), ("far", 8, 8)]
    return (
        model,
        history_df,
        create_local_df(
            spark,
            opening_hours,
            "establecimiento string, open_hour int, close_hour int",
        ),
    )


@pytest.mark.parametrize("block_classes", [1, 100])
def test_score_breaks_ties_by_smallest_name_and_handles_extreme_logits(
    spark, block_classes
):
    model = make_constant_model(spark, block_classes, a=1_000.0, Z=1_000.0, b=-1_000.0)
    prepared_df = model.prepare(
        make_visits_df(
            spark, [{"establecimiento": name} for name in ("a", "b", "unknown")]
        )
    )
    assert collect_sorted_tuples(
        score(
            prepared_df,
            model.classifier,
            [*PREDICTION_COLUMNS, *LABEL_RANK_COLUMNS],
            ["txn_id"],
        )
    ) == [
        (1, "Z", 1_000.0, 0.5, 0.5, 0, 2, 2),
        (2, "Z", 1_000.0, 0.5, 0.0, 2, 1, 3),
        (3, "Z", 1_000.0, 0.5, 0.0, None, None, None),
    ]


def test_treats_missing_and_unknown_values_and_weights_as_zero(spark):
    connections = [
        *(
            (1, "edad", "h", 1.0),
            (1, "log_monto", "h", float("nan")),
            (1, "ciudad=Alba", "h", 2.0),
            (1, "bias", "h", -1.0),
        ),
        *(
            (1, "zona=North", "h", 50.0),
            (2, "h", "a", 2.0),
            (2, "ghost", "a", 50.0),
            (3, "h", "no class", 50.0),
        ),
    ]
    model = Model.from_connections(
        create_local_df(spark, connections, CONNECTIONS_SCHEMA)
    )
    visits_df = make_visits_df(
        spark,
        [
            {},
            {"edad": float("nan"), "monto": -5.0, "hora_inicio": None},
            {"edad": None, "ciudad": "alba"},
        ],
    )
    assert collect_sorted_tuples(
        score(model.prepare(visits_df), model.classifier, ["logit"], ["txn_id"])
    ) == [(1, 62.0), (2, 2.0), (3, 0.0)]


def test_rejects_empty_and_oversized_models(spark):
    with pytest.raises(ValueError, match="no classes"):
        make_constant_model(spark)
    check_model_size(spark, [36, 1024, 256, 256, 1_000_000])
    with configured(spark, {MODEL_BYTES: "50"}), pytest.raises(
        MemoryError, match=MODEL_BYTES
    ):
        make_constant_model(spark, **{"a name that takes most of the room": 1.0})


@pytest.fixture(scope="module")
def labelled(spark, small):
    """Return the saved model's prepared DataFrame and classifier, plus encoded inputs and a NumPy loss function."""
    model = Model.load(spark, get_table_path(small, "model_weights"))
    prepared_df = model.prepare(load(spark, small, "visit_history"))
    classifier = model.classifier
    [batch] = prepared_df.toArrow().combine_chunks().to_batches()
    batch = batch.filter(classifier.class_of(batch["establecimiento"]) >= 0)

    def compute_losses(inputs):
        return classifier.network.scores(
            inputs, classifier.class_of(batch["establecimiento"])
        ).loss

    return prepared_df, classifier, classifier.inputs.encode(batch), compute_losses
