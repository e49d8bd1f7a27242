"""Queries for the serving pipeline, from request parsing to recommendations."""

from pyspark.sql import DataFrame, SparkSession

from venuecast.core.staging import create_local_df
from venuecast.jobs import serving
from venuecast.model.backtest import backtest_serving
from venuecast.model.recommender import Recommender
from venuecast.operators import catalogue, members, requests
from venuecast.plans.inputs import (
    split_visits_at_cutoff,
    read_catalogue,
    load_stored_model,
    load_recommender,
)
from venuecast.session import make_scratch_path
from venuecast.sources.tables import load, get_table_path


def parse_request_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each JSON request body, returning its fields or the reason it was rejected."""
    parsed = serving.parse(
        spark,
        get_table_path(data_dir, "request_bodies"),
        make_scratch_path(spark, "bodies"),
    )
    return parsed.drop("received_at", "body")


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate requests, apply the default `k` and report the first validation rule each one fails."""
    validated = serving.check(
        spark,
        get_table_path(data_dir, "rec_requests"),
        make_scratch_path(spark, "requests"),
    )
    return validated.select(
        "request_id",
        "n_deliveries",
        "id_persona",
        "ciudad",
        "hora",
        "k",
        "reject_reason",
    )


def member_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the visit history of all members who sent a request."""
    visits = members.visits_of(
        load(spark, data_dir, "visit_history"), load(spark, data_dir, "rec_requests")
    )
    return visits.select(
        "txn_id",
        "id_persona",
        "hora_inicio",
        "ciudad",
        "especialidad",
        "establecimiento",
        "monto",
    )


def latest_row_per_member(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each member's most recent visit."""
    return members.latest_visits(load(spark, data_dir, "visit_history"))


def cold_start_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median and mean fallback profiles for members with no visit history."""
    profiles = members.cold_start_profiles(load(spark, data_dir, "visit_history"))
    columns_ddl = ", ".join(
        f"{name} {data_type}" for name, data_type in members.TEMPLATE_TYPES.items()
    )
    records = [(name, *profile.values()) for name, profile in profiles.items()]
    return create_local_df(spark, records, f"profile string, {columns_ddl}")


def build_request_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the model input row for each valid request."""
    templates = requests.RequestTemplates.fit(load(spark, data_dir, "visit_history"))
    return templates.input_rows(_load_valid_requests(spark, data_dir))


def item_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the serving catalogue with each establishment's primary city and opening hours."""
    history_path = get_table_path(data_dir, "visit_history")
    hours_path = get_table_path(data_dir, "opening_hours")
    return serving.build_catalogue(
        spark, history_path, hours_path, make_scratch_path(spark, "catalogue")
    )


def candidate_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the requests with fewer than `k` open candidates, by city and hour."""
    return catalogue.candidate_coverage(
        _load_valid_requests(spark, data_dir), read_catalogue(spark, data_dir)
    )


def recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top k establishments for each request, filtered by city and opening hours."""
    requests_path = get_table_path(data_dir, "rec_requests")
    recommender = load_recommender(spark, data_dir, requests=requests_path)
    return serving.recommend(
        spark, requests_path, recommender, make_scratch_path(spark, "answers")
    )


def recommend_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one response per valid request, with its ranked recommendations and flags."""
    requests_path = get_table_path(data_dir, "rec_requests")
    recommender = load_recommender(spark, data_dir, requests=requests_path)
    return serving.respond(
        spark, requests_path, recommender, make_scratch_path(spark, "responses")
    )


def recommend_unconstrained(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most probable establishments for each request, with no city or time filter."""
    input_paths = (
        get_table_path(data_dir, name)
        for name in ("rec_requests", "model_weights", "visit_history")
    )
    return serving.predict(
        spark, *input_paths, make_scratch_path(spark, "answers")
    ).drop("used_real_user_data")


def recommend_popular(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most visited establishments in each member's city, without using a model."""
    return catalogue.recommend_popular(load(spark, data_dir, "visit_history"))


def serving_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the recommendation hit rate on held-out visits, per city, for known and cold-start members."""
    history, holdout = split_visits_at_cutoff(spark, data_dir)
    recommender = Recommender.load(
        load_stored_model(spark, data_dir),
        history,
        load(spark, data_dir, "opening_hours"),
    )
    return backtest_serving(recommender, holdout)


def _load_valid_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.accepted(
        requests.validate_requests(load(spark, data_dir, "rec_requests"))
    )
