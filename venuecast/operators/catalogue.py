"""The establishment catalogue (home cities and opening hours) and popularity-based recommendations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    isnull,
    lit,
    min_by,
    sequence,
    struct,
    when,
)

from venuecast.core.lookup import lookup
from venuecast.core.ordering import top_k_per_group
from venuecast.core.staging import stage
from venuecast.operators.frequencies import count_combinations
from venuecast.operators.members import latest_visits


def infer_home_cities(visits: DataFrame) -> DataFrame:
    """Return each establishment's home `ciudad`, total visits (`n_rows`) and home-city visits (`n_home_rows`).

    A visit records the member's city, so the home city is the most frequent one. Ties go to the smallest name.
    """
    city_counts = count_combinations(visits, ["establecimiento", "ciudad"])
    return city_counts.groupBy("establecimiento").agg(
        min_by("ciudad", struct(-col("n_rows"), "ciudad")).alias("ciudad"),
        F.sum("n_rows").alias("n_rows"),
        F.max("n_rows").alias("n_home_rows"),
    )


def with_opening_hours(home_cities: DataFrame, opening_hours: DataFrame) -> DataFrame:
    """Build the catalogue by joining `open_hour` and `close_hour` to home cities. Unknown hours are null."""
    return home_cities.join(opening_hours, "establecimiento", "left")


def is_open(hour: Column, overnight: bool = False) -> Column:
    """Return whether a catalogue entry is open at `hour`. Entries with unknown hours are treated as always open.

    Opening hours that span midnight never match unless `overnight` is set.
    """
    has_opened = col("open_hour") <= hour
    is_before_close = hour < col("close_hour")
    is_within_hours = has_opened & is_before_close
    if overnight:
        is_within_hours |= (col("close_hour") < col("open_hour")) & (
            has_opened | is_before_close
        )
    return isnull("open_hour") | is_within_hours


def candidate_coverage(
    requests: DataFrame, catalogue: DataFrame, overnight: bool = False
) -> DataFrame:
    """Count total and open establishments, and requests with too few open, per city and hour of valid requests."""
    schedules = count_combinations(catalogue, ["ciudad", "open_hour", "close_hour"])
    hourly = schedules.withColumn("hora", explode(sequence(lit(0), lit(23)))).groupBy(
        "ciudad", "hora"
    )
    candidate_counts = hourly.agg(
        F.sum("n_rows").alias("n_in_city"),
        F.sum(when(is_open(col("hora"), overnight), col("n_rows"))).alias("n_open"),
    )
    request_counts = count_combinations(requests, ["ciudad", "hora", "k"])
    coverage = request_counts.join(candidate_counts, ["ciudad", "hora"], "left").fillna(
        0, ["n_in_city", "n_open"]
    )
    return coverage.groupBy("ciudad", "hora").agg(
        F.sum("n_rows").alias("n_requests"),
        F.max("n_in_city").alias("n_in_city"),
        F.max("n_open").alias("n_open"),
        F.sum(when(col("k") > col("n_open"), col("n_rows")).otherwise(0)).alias(
            "n_short"
        ),
    )


def recommend_popular(visits: DataFrame, k: int = 5) -> DataFrame:
    """Recommend to each member the `k` most visited establishments whose home city matches their latest visit."""
    home_cities = infer_home_cities(visits)
    top_k = top_k_per_group(
        home_cities, k, [desc("n_rows"), "establecimiento"], ["ciudad"]
    )
    city_totals = home_cities.groupBy("ciudad").agg(F.sum("n_rows").alias("city_rows"))
    visit_share = (col("n_rows") / col("city_rows")).alias("probability")
    city_rankings = stage(
        top_k.join(city_totals, "ciudad").select(
            "ciudad", "rank", "establecimiento", visit_share
        )
    )

    members = latest_visits(
        visits.select("txn_id", "hora_inicio", "id_persona", "ciudad")
    )
    recommendations = lookup(members, city_rankings, ["ciudad"], "inner", "id_persona")
    return recommendations.select(
        "id_persona", "rank", "establecimiento", "ciudad", "probability"
    )
