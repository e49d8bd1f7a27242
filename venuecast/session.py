"""SparkSession setup for the CLI, and the session configuration that the library reads."""

import tempfile
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

CHECKPOINT_DIR = "spark.checkpoint.dir"
BROADCAST_BYTES = "spark.venuecast.broadcastBytes"
HOT_KEY_ROWS = "spark.venuecast.hotKeyRows"
MODEL_BYTES = "spark.venuecast.modelBytes"
PAIR_BLOCK_ROWS = "spark.venuecast.pairBlockRows"
SINGLE_TASK_ROWS = "spark.venuecast.singleTaskRows"

# These limits only control how work is distributed; they never affect results.
_DEFAULT_LIMITS = {
    BROADCAST_BYTES: 64 * 1024 * 1024,
    HOT_KEY_ROWS: 20_000,
    MODEL_BYTES: 2 * 1024 * 1024 * 1024,
    PAIR_BLOCK_ROWS: 2_000,
    SINGLE_TASK_ROWS: 100_000,
}

_SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(
    master: str | None = None, config_overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession configured for the jobs. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("venuecast").config(
        map={**_SESSION_SETTINGS, **(config_overrides or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_size_limit(spark: SparkSession, config_key: str) -> int:
    """Return a size limit from the session config, falling back to the library default."""
    return int(spark.conf.get(config_key, str(_DEFAULT_LIMITS[config_key])))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared directory for checkpoints and intermediate tables, setting it on the SparkContext if unset.

    On a cluster, `spark.checkpoint.dir` must be set. Only local mode falls back to a temporary directory.
    """
    sc = spark.sparkContext
    active_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR, None) or active_dir
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="venuecast-")
    if not active_dir:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{ensure_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently so that straggler tasks do not leave executors idle."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
