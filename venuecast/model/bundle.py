"""Model bundle: a classifier and its fitted features, loadable from two storage formats."""

import io
from dataclasses import asdict, dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from venuecast import schemas
from venuecast.core.staging import measure_size
from venuecast.model.classifier import (
    Classifier,
    InputLayout,
    check_memory_limit,
    check_model_size,
)
from venuecast.model.network import Layer, Network
from venuecast.operators.features import FEATURE_TABLE, FittedFeatures
from venuecast.operators.frequencies import null_non_finite
from venuecast.sources import files
from venuecast.sources.snapshots import resolve_snapshot_path
from venuecast.sources.tables import read_table

# Input columns of a model stored as a weights table. One-hot units are named COLUMN=VALUE.
_TABLE_NUMERIC_COLUMNS = (
    "hora",
    "dia_semana",
    "log_monto",
    "edad",
    "antiguedad_socio_unico",
)
_TABLE_ONE_HOT_COLUMNS = ("ciudad", "especialidad", "segmento_comercial")
_BIAS = "bias"


@dataclass(frozen=True)
class Model:
    """A classifier and the fitted features that produce its inputs."""

    classifier: Classifier
    features: FittedFeatures

    @property
    def homes(self) -> DataFrame | None:
        """Each establishment's home city at training time, or None for an externally trained model."""
        table = self.features.tables.get("home_cities")
        return table.rows if table else None

    def prepare(self, visits: DataFrame, row_id: str = "txn_id") -> DataFrame:
        """Add the classifier's input columns to visit or request rows."""
        return self.features.transform(visits, row_id)

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Write the model as Parquet tables, JSON and one NumPy array. Nothing is pickled."""
        self.features.save(spark, f"{model_dir}/features")
        classifier, buffer = self.classifier, io.BytesIO()
        np.save(buffer, classifier.network.flat())
        files.write_bytes(spark, f"{model_dir}/parameters.npy", buffer.getvalue())
        metadata = {
            "sizes": classifier.network.sizes,
            "classes": classifier.classes,
            "inputs": asdict(classifier.inputs),
        }
        files.write_json(spark, f"{model_dir}/classifier.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Model":
        """Load a saved model or a weights table. If `path` is a snapshot store, load the latest version."""
        model_dir = resolve_snapshot_path(spark, path)
        if not files.exists(spark, f"{model_dir}/classifier.json"):
            return cls.from_connections(
                read_table(spark, model_dir, schemas.MODEL_WEIGHTS)
            )
        metadata = files.read_json(spark, f"{model_dir}/classifier.json")
        check_model_size(spark, metadata["sizes"])
        parameters = np.load(
            io.BytesIO(files.read_bytes(spark, f"{model_dir}/parameters.npy"))
        )
        network = Network.view(metadata["sizes"], parameters)
        classifier = Classifier(
            InputLayout(**metadata["inputs"]), network, metadata["classes"]
        )
        return cls(classifier, FittedFeatures.load(spark, f"{model_dir}/features"))

    @classmethod
    def from_connections(cls, weights: DataFrame) -> "Model":
        """Build a model with one hidden layer from rows of `layer`, `from_unit`, `to_unit` and `weight`.

        Layer 1 is the hidden layer and layer 2 is the output layer. Anything unknown or missing is treated as 0.
        """
        clean_weights = null_non_finite(weights.where(col("layer").isin(1, 2))).fillna(
            0.0
        )
        check_memory_limit(weights.sparkSession, measure_size(clean_weights).n_bytes)
        connections = clean_weights.toArrow().to_pandas()
        layer1, layer2 = (
            connections[connections["layer"] == layer] for layer in (1, 2)
        )

        sources = sorted(set(layer1["from_unit"]))
        categories = {
            name: [
                unit.removeprefix(f"{name}=")
                for unit in sources
                if unit.startswith(f"{name}=")
            ]
            for name in _TABLE_ONE_HOT_COLUMNS
        }
        inputs = [
            *_TABLE_NUMERIC_COLUMNS,
            *(
                f"{name}={value}"
                for name, values in categories.items()
                for value in values
            ),
        ]
        hidden = sorted(set(layer1["to_unit"]) - {_BIAS})
        classes = sorted(set(layer2["to_unit"]))
        check_model_size(weights.sparkSession, [len(inputs), len(hidden), len(classes)])

        network = Network(
            (
                _build_dense_layer(layer1, inputs, hidden),
                _build_dense_layer(layer2, hidden, classes),
            )
        )
        features = FittedFeatures(
            FEATURE_TABLE.only(*_TABLE_NUMERIC_COLUMNS), tables={}, max_tenure=None
        )
        return cls(
            Classifier(
                InputLayout(_TABLE_NUMERIC_COLUMNS, categories), network, classes
            ),
            features,
        )


def _build_dense_layer(
    connections: pd.DataFrame, sources: list[str], targets: list[str]
) -> Layer:
    rows = pd.Index([*sources, _BIAS]).get_indexer(connections["from_unit"])
    columns = pd.Index(targets).get_indexer(connections["to_unit"])
    is_known = (rows >= 0) & (columns >= 0)
    matrix = np.zeros((len(sources) + 1, len(targets)))
    matrix[rows[is_known], columns[is_known]] = connections["weight"].to_numpy()[
        is_known
    ]
    return matrix[:-1], matrix[-1]
