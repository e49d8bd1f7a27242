"""Tests that results stay correct when shuffle outputs are dropped mid-job, simulating executor loss."""

import threading

import pytest

from tests.support import LARGE_SCALE_CONF, assert_same_rows, configured, run_sql
from venuecast.plans import (
    features,
    features_sql,
    matching,
    matching_sql,
    sampling,
    sampling_sql,
)

REFERENCE_SQL = {
    sampling.split_positional: sampling_sql.SPLIT_POSITIONAL,
    features.reindex_frequent_classes: features_sql.REINDEX_FREQUENT_CLASSES,
    matching.similar_name_pairs: matching_sql.SIMILAR_NAME_PAIRS,
}


@pytest.fixture
def lost_shuffles(spark):
    """Unregister each new shuffle's map outputs once, as soon as it completes, and yield the affected shuffle IDs."""
    tracker = spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
    first_shuffle_id = spark._jsc.sc().newShuffleId() + 1
    lost_ids, stop_event = [], threading.Event()

    def drop_shuffle_outputs():
        while not stop_event.wait(0.002):
            registered_ids = tracker.shuffleStatuses().keys().mkString(" ").split()
            for shuffle_id in {
                sid for sid in map(int, registered_ids) if sid >= first_shuffle_id
            } - set(lost_ids):
                status = tracker.shuffleStatuses().get(shuffle_id)
                if (
                    status.isDefined()
                    and status.get().findMissingPartitions().isEmpty()
                ):
                    status.get().removeOutputsOnExecutor(
                        spark.sparkContext.getConf().get("spark.executor.id")
                    )
                    lost_ids.append(shuffle_id)

    fault_injector = threading.Thread(target=drop_shuffle_outputs)
    fault_injector.start()
    yield lost_ids
    stop_event.set()
    fault_injector.join()


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_recovers_from_lost_shuffle_outputs(spark, tiny, lost_shuffles, query):
    with configured(spark, LARGE_SCALE_CONF):
        assert_same_rows(query(spark, tiny), run_sql(REFERENCE_SQL[query], tiny))
    assert lost_shuffles
