"""Training tests on synthetic visits with a known signal: the city predicts the establishment."""

import json
import random
import tracemalloc
from dataclasses import replace
from datetime import datetime
from pathlib import Path

import numpy as np
import pytest

from tests.support import make_visit_records, write_parquet
from venuecast import schemas
from venuecast.model.network import Inputs, Network, count_parameters, unflatten_layers
from venuecast.model.scoring import LABEL_RANK_COLUMNS, PREDICTION_COLUMNS, score
from venuecast.sources.tables import read_table


def make_synthetic_visits(n_rows: int = 2_000) -> list[dict]:
    rng = random.Random(5)
    overrides = []
    for _ in range(n_rows):
        city = rng.randrange(6)
        overrides.append(
            {
                "id_persona": rng.choice([None, *range(200)]),
                "hora_inicio": rng.choice(
                    [None, *(datetime(2024, 5, 1, hour) for hour in range(24))]
                ),
                "monto": rng.choice([float("nan"), -3.0, 1e30, *map(float, range(30))]),
                "ciudad": f"city {city}",
                "establecimiento": f"place {city if rng.random() < 0.9 else rng.randrange(6)}",
            }
        )
    return make_visit_records([*overrides, *[{"establecimiento": "too rare"}] * 9])


@pytest.fixture(scope="module")
def history(tmp_path_factory):
    return write_parquet(
        tmp_path_factory.mktemp("planted") / "visits.parquet",
        make_synthetic_visits(),
        schemas.VISITS,
    )


@pytest.mark.parametrize("block_classes", [2, 5])
def test_backpropagation_matches_finite_differences(block_classes):
    rng = np.random.default_rng(0)
    layer_sizes = (12, 5, 3, 5)
    parameters = rng.normal(size=count_parameters(layer_sizes))
    labels = rng.integers(5, size=7)
    one_hot_indices = np.array([rng.choice([-1, 4, 5], 7), rng.choice([8, 11], 7)]).T
    inputs = Inputs(rng.normal(size=(7, 4)), one_hot_indices)
    dropout_masks = [2.0 * (rng.random((7, size)) < 0.5) for size in layer_sizes[1:-1]]

    def compute_loss(flat_parameters):
        network = Network.view(layer_sizes, flat_parameters)
        logits = (
            network.forward(inputs, dropout_masks)[-1] @ network.layers[-1][0]
            + network.layers[-1][1]
        )
        return (np.log(np.exp(logits).sum(axis=1)) - logits[range(7), labels]).sum()

    network = Network.view(layer_sizes, parameters, block_classes)
    analytic_gradient = np.zeros_like(parameters)
    activations = network.forward(inputs, dropout_masks)
    for layer_index, columns, deltas in network.backward(
        activations, labels, dropout_masks
    ):
        units, layer_inputs = (
            (slice(-1), activations[layer_index - 1])
            if layer_index
            else inputs.touched()
        )
        layer_gradient = unflatten_layers(layer_sizes, analytic_gradient)[layer_index]
        layer_gradient[units, columns], layer_gradient[-1, columns] = (
            layer_inputs.T @ deltas,
            deltas.sum(axis=0),
        )
    numerical_gradient = [
        (compute_loss(parameters + step) - compute_loss(parameters - step)) / 2e-6
        for step in 1e-6 * np.eye(len(parameters))
    ]
    assert analytic_gradient == pytest.approx(numerical_gradient, abs=1e-6)
