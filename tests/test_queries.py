"""Tests that compare the built-in queries with their DuckDB reference SQL and check their physical plans."""

from pathlib import Path

import pytest

from tests.support import (
    LARGE_SCALE_CONF,
    assert_same_rows,
    configured,
    get_physical_plan,
    recorded_work,
    run_sql,
)
from venuecast.plans import (
    cleaning,
    cleaning_sql,
    drift,
    drift_sql,
    evaluation,
    evaluation_sql,
    features,
    features_sql,
    listings,
    listings_sql,
    matching,
    matching_sql,
    profiling,
    profiling_sql,
    sampling,
    sampling_sql,
    serving,
    serving_sql,
)
from venuecast.plans.registry import QUERIES
from venuecast.session import BROADCAST_BYTES

REFERENCE_SQL = {
    cleaning.type_transactions: cleaning_sql.TYPE_TRANSACTIONS,
    cleaning.prepare_members: cleaning_sql.PREPARE_MEMBERS,
    cleaning.build_extended: cleaning_sql.BUILD_EXTENDED,
    cleaning.rejected_transactions: cleaning_sql.REJECTED_TRANSACTIONS,
    cleaning.clean_transactions: cleaning_sql.CLEAN_TRANSACTIONS,
    cleaning.filter_attrition: cleaning_sql.FILTER_ATTRITION,
    cleaning.normalize_text: cleaning_sql.NORMALIZE_TEXT,
    cleaning.parse_alias_dictionary: cleaning_sql.PARSE_ALIAS_DICTIONARY,
    cleaning.canonicalize_names: cleaning_sql.CANONICALIZE_NAMES,
    cleaning.filter_history: cleaning_sql.FILTER_HISTORY,
    cleaning.filter_until_stable: cleaning_sql.FILTER_UNTIL_STABLE,
    listings.pick_newest_snapshot: listings_sql.PICK_NEWEST_SNAPSHOT,
    listings.pick_latest_dated: listings_sql.PICK_LATEST_DATED,
    sampling.split_positional: sampling_sql.SPLIT_POSITIONAL,
    features.temporal_features: features_sql.TEMPORAL_FEATURES,
    features.user_features: features_sql.USER_FEATURES,
    features.interaction_features: features_sql.INTERACTION_FEATURES,
    features.spending_features: features_sql.RELATIVE_SPENDING,
    features.member_only_features: features_sql.MEMBER_ONLY_FEATURES,
    features.item_ticket_stats: features_sql.ITEM_TICKET_STATS,
    features.fit_features: features_sql.FIT_FEATURES,
    features.featurize_raw_extracts: features_sql.FEATURIZE_RAW_EXTRACTS,
    features.fit_label_vocabularies: features_sql.FIT_LABEL_VOCABULARIES,
    features.fitted_state_tables: features_sql.FITTED_STATE_TABLES,
    features.transform_features: features_sql.TRANSFORM_FEATURES,
    features.lookup_fitted_stats: features_sql.LOOKUP_FITTED_STATS,
    features.label_encode_apply: features_sql.LABEL_ENCODE_APPLY,
    features.assemble_features: features_sql.ASSEMBLE_FEATURES,
    features.reindex_frequent_classes: features_sql.REINDEX_FREQUENT_CLASSES,
    profiling.validate_features: profiling_sql.VALIDATE_FEATURES,
    profiling.dataset_summary: profiling_sql.DATASET_SUMMARY,
    profiling.missing_value_report: profiling_sql.MISSING_VALUE_REPORT,
    profiling.distribution_stats: profiling_sql.DISTRIBUTION_STATS,
    profiling.iqr_outliers: profiling_sql.IQR_OUTLIERS,
    profiling.correlation_matrix: profiling_sql.CORRELATION_MATRIX,
    profiling.quantile_summary: profiling_sql.QUANTILE_SUMMARY,
    profiling.value_shares: profiling_sql.VALUE_SHARES,
    profiling.busiest_and_quietest: profiling_sql.BUSIEST_AND_QUIETEST,
    profiling.group_size_distribution: profiling_sql.GROUP_SIZE_DISTRIBUTION,
    profiling.group_box_stats: profiling_sql.GROUP_BOX_STATS,
    profiling.histograms: profiling_sql.HISTOGRAMS,
    drift.drift_report: drift_sql.DRIFT_REPORT,
    drift.slice_quality_profile: drift_sql.SLICE_QUALITY_PROFILE,
    drift.compare_histograms: drift_sql.COMPARE_HISTOGRAMS,
    matching.char_tfidf: matching_sql.CHAR_TFIDF,
    matching.similar_name_pairs: matching_sql.SIMILAR_NAME_PAIRS,
    matching.name_clusters: matching_sql.NAME_CLUSTERS,
    matching.match_new_names: matching_sql.MATCH_NEW_NAMES,
    evaluation.score_batch: evaluation_sql.SCORE_BATCH,
    evaluation.label_ranks: evaluation_sql.LABEL_RANKS,
    evaluation.evaluate_model: evaluation_sql.EVALUATE_MODEL,
    evaluation.ranking_metrics: evaluation_sql.RANKING_METRICS,
    evaluation.metrics_by_slice: evaluation_sql.METRICS_BY_SLICE,
    evaluation.constrained_replay_metrics: evaluation_sql.CONSTRAINED_REPLAY_METRICS,
    evaluation.popularity_baseline_metrics: evaluation_sql.POPULARITY_BASELINE_METRICS,
    serving.validate_requests: serving_sql.VALIDATE_REQUESTS,
    serving.member_history: serving_sql.MEMBER_HISTORY,
    serving.latest_row_per_member: serving_sql.LATEST_ROW_PER_MEMBER,
    serving.cold_start_profile: serving_sql.COLD_START_PROFILE,
    serving.build_request_rows: serving_sql.BUILD_REQUEST_ROWS,
    serving.item_catalogue: serving_sql.ITEM_CATALOGUE,
    serving.candidate_coverage: serving_sql.CANDIDATE_COVERAGE,
    serving.recommend: serving_sql.RECOMMEND,
    serving.recommend_responses: serving_sql.RECOMMEND_RESPONSES,
    serving.recommend_unconstrained: serving_sql.RECOMMEND_UNCONSTRAINED,
    serving.recommend_popular: serving_sql.RECOMMEND_POPULAR,
    serving.serving_backtest: serving_sql.SERVING_BACKTEST,
}

LARGE_LOOKUP_QUERIES = [
    cleaning.filter_history,
    features.interaction_features,
    features.lookup_fitted_stats,
    profiling.group_box_stats,
    drift.drift_report,
    matching.name_clusters,
    serving.recommend,
    serving.recommend_popular,
]


def name_of(query):
    return query.__name__


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=name_of)
def test_query_matches_reference_sql(spark, tiny, query):
    result_df = query(spark, tiny)
    plan = get_physical_plan(result_df)
    assert not [
        node
        for node in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")
        if node in plan
    ]
    assert_same_rows(result_df, run_sql(REFERENCE_SQL[query], tiny))


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=name_of)
def test_query_matches_reference_sql_on_edge_case_data(spark, awkward, query):
    assert_same_rows(query(spark, awkward), run_sql(REFERENCE_SQL[query], awkward))


@pytest.mark.parametrize("query", LARGE_LOOKUP_QUERIES, ids=name_of)
def test_query_matches_reference_sql_without_broadcasts(spark, tiny, query):
    with configured(spark, LARGE_SCALE_CONF):
        assert_same_rows(query(spark, tiny), run_sql(REFERENCE_SQL[query], tiny))


@pytest.mark.parametrize(
    "query", [features.label_encode_apply, features.item_ticket_stats], ids=name_of
)
def test_query_matches_reference_sql_when_only_frequent_names_are_broadcast(
    spark, small, query
):
    with configured(spark, {BROADCAST_BYTES: "15000"}):
        result_df = query(spark, small)
        assert "Union" in get_physical_plan(result_df)
        assert_same_rows(result_df, run_sql(REFERENCE_SQL[query], small))


@pytest.mark.parametrize(
    "query", [cleaning.type_transactions, features.temporal_features], ids=name_of
)
def test_per_row_queries_do_not_shuffle(spark, tiny, query):
    assert "Exchange" not in get_physical_plan(query(spark, tiny))


def test_scans_prune_unused_columns(spark, tiny):
    plan = get_physical_plan(features.spending_features(spark, tiny))
    assert "ReadSchema: struct<txn_id:bigint,id_persona:bigint,monto:double>" in plan


@pytest.mark.parametrize(
    ("query", "table"),
    [
        (cleaning.clean_transactions, "raw_transactions"),
        (features.fit_features, "visit_history"),
    ],
)
def test_large_jobs_scan_largest_table_three_times(spark, tiny, query, table):
    with recorded_work(spark) as metrics:
        query(spark, tiny)
    assert metrics.n_scans(table) == 3


def test_recommend_sorts_only_visits_of_requesting_members(spark, tiny):
    with recorded_work(spark) as metrics:
        serving.recommend(spark, tiny)
    [latest_visits_plan] = [
        plan for plan in metrics.plans if "max_by(struct(txn_id" in plan
    ]
    assert "LeftSemi" in latest_visits_plan


def test_every_query_is_documented():
    query_docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert [name for name in QUERIES if f"| `{name}` |" not in query_docs] == []
