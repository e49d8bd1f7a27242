"""Tests for per-task scoring with a synthetic network whose classes span several blocks."""

import numpy as np
import pyarrow as pa
import pytest
from venuecast.model.classifier import BLOCK_ROWS, LABEL, Classifier, InputLayout
from venuecast.model.network import Network, count_parameters

N_CLASSES = 5_000


@pytest.fixture(scope="module")
def classifier():
    layer_sizes = (4, 8, N_CLASSES)
    network = Network.view(
        layer_sizes, np.random.default_rng(0).normal(size=count_parameters(layer_sizes))
    )
    for params in network.layers[-1]:
        params[..., -500:] = params[..., :500]
    return Classifier(
        InputLayout(["monto"], {"code": 3}),
        network,
        [f"place {i:04d}" for i in range(N_CLASSES)],
    )


@pytest.fixture(scope="module")
def block(classifier):
    rng = np.random.default_rng(1)
    columns = {
        "monto": rng.normal(size=BLOCK_ROWS),
        "code": (rng.random(BLOCK_ROWS) < 0.05).astype(np.int64),
        "hora": rng.integers(2, size=BLOCK_ROWS),
        LABEL: rng.choice(classifier.classes, BLOCK_ROWS),
    }
    return pa.record_batch(
        columns | {"ciudad": ["Alba"] * BLOCK_ROWS, "k": [3] * BLOCK_ROWS}
    )


@pytest.fixture(scope="module")
def logits(classifier, block):
    weights, biases = classifier.network.layers[-1]
    reference_logits = (
        classifier.network.forward(classifier.inputs.encode(block))[-1] @ weights
        + biases
    )
    reference_logits[:, -500:] = reference_logits[:, :500]
    return reference_logits


@pytest.fixture
def computed(monkeypatch):
    """Record the size of every logit block computed by any network during a test."""
    block_sizes = []
    original_block_logits = Network._block_logits

    def block_logits_spy(*args):
        result = original_block_logits(*args)
        block_sizes.append(result.size)
        return result

    monkeypatch.setattr(Network, "_block_logits", block_logits_spy)
    return block_sizes


def argsort_descending(logits):
    return np.argsort(-logits, axis=1, kind="stable")


def test_loss_and_rank_compute_each_logit_once(classifier, block, logits, computed):
    labels = classifier.class_of(block[LABEL])
    loss, rank = classifier.network.outputs(
        classifier.inputs.encode(block), labels, "loss", "label_rank"
    )
    assert loss == pytest.approx(
        np.log(np.exp(logits).sum(axis=1)) - logits[range(BLOCK_ROWS), labels]
    )
    assert np.array_equal(
        rank, (argsort_descending(logits) == labels[:, None]).argmax(axis=1) + 1
    )
    assert sum(computed) == logits.size


def assert_top_three(predictions, classifier, logits):
    top_indices, (names, probabilities) = (
        argsort_descending(logits)[:, :3],
        predictions.flatten().flatten(),
    )
    expected = np.exp(np.take_along_axis(logits, top_indices, axis=1)) / np.exp(
        logits
    ).sum(axis=1, keepdims=True)
    assert names == classifier.class_names.take(top_indices.ravel())
    assert probabilities.to_numpy() == pytest.approx(expected.ravel())
