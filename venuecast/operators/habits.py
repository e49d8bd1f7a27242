"""Visit frequency and spending statistics per member, and ticket statistics per establishment.

Statistics are aggregated and joined back to avoid skew: a window partitioned by member would put all rows for a
hot key in one task.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    grouping,
    isnotnull,
    lit,
    map_from_entries,
    stddev_samp,
    struct,
    try_divide,
    try_element_at,
    when,
)

from venuecast.core.lookup import Lookup, lookup, join_lookups
from venuecast.core.staging import Sized, alias_columns, stage, stage_parts
from venuecast.functions.numbers import finite
from venuecast.schemas import TENURE_COLUMN
from venuecast.session import BROADCAST_BYTES, get_size_limit

SPENDING_STATS = (
    "user_avg_spending",
    "user_std_spending",
    "user_min_spending",
    "user_max_spending",
)
SPENDING_FEATURES = (*SPENDING_STATS, "spending_deviation", "spending_ratio")
_MAX_PACKED_VALUES = 128


def spending_aggregates() -> dict[str, Column]:
    """Build aggregates for `n_rows` and the amount's mean, standard deviation, min and max, each 0 if undefined."""
    amount = finite(col("monto"))
    stats = zip(SPENDING_STATS, (avg, stddev_samp, F.min, F.max), strict=True)
    return {
        "n_rows": count("*"),
        **{name: coalesce(agg_fn(amount), lit(0.0)) for name, agg_fn in stats},
    }


def member_statistics(
    visits: DataFrame, frequency_columns: Mapping[str, str], with_spending: bool
) -> tuple[dict[str, Sized], float | None]:
    """Compute statistics tables for non-null member ids and the overall maximum tenure in one scan and one shuffle.

    Each (name, column) in `frequency_columns` yields a table of that name with visit counts per member and value.
    If `with_spending` is set, `member_spending` holds each member's `spending_aggregates`.
    """
    group_keys = {
        name: ["id_persona", column] for name, column in frequency_columns.items()
    }
    table_columns = {name: [*group_keys[name], name] for name in frequency_columns}
    aggregates = dict.fromkeys(frequency_columns, count("*")) | {
        "tenure": F.max(TENURE_COLUMN)
    }
    if with_spending:
        group_keys["member_spending"], aggregates = [
            "id_persona"
        ], aggregates | spending_aggregates()
        table_columns["member_spending"] = ["id_persona", *spending_aggregates()]
    table_labels = (
        when(grouping(column) == 0, name) for name, column in frequency_columns.items()
    )
    aggregates["part"] = when(
        isnotnull("id_persona"), coalesce(*table_labels, lit("member_spending"))
    )
    grouped = visits.groupingSets(
        list(group_keys.values()), "id_persona", *frequency_columns.values()
    )
    tables, metrics = stage_parts(
        grouped.agg(*alias_columns(aggregates)), table_columns, tenure=F.max("tenure")
    )
    return tables, metrics["tenure"]


def spending_features() -> dict[str, Column]:
    """Return the joined `SPENDING_STATS` and features comparing the row's amount to them, each 0 if undefined."""
    stats = {name: coalesce(name, lit(0.0)) for name in SPENDING_STATS}
    amount = finite(col("monto"))
    mean = stats["user_avg_spending"]
    return {
        **stats,
        "spending_deviation": coalesce(
            try_divide(amount - mean, stats["user_std_spending"] + 1), lit(0.0)
        ),
        "spending_ratio": coalesce(try_divide(amount, mean + 1), lit(0.0)),
    }


def member_lookups(
    count_tables: Sequence[Sized], spending: Sized | None
) -> tuple[list[Lookup], dict[str, Column]]:
    """Build the lookups that join `member_statistics` tables to visits, and the resulting feature expressions.

    The tables are broadcast only if their combined size fits the limit, since all are held in memory at once and
    each expands to several times its size. Otherwise they are packed into one profile row per member, so the join
    needs a single shuffle.
    """
    tables = [table for table in [*count_tables, spending] if table]
    n_bytes = sum(table.n_bytes for table in tables)
    should_pack = len(tables) > 1 and n_bytes > get_size_limit(
        tables[0].rows.sparkSession, BROADCAST_BYTES
    )
    lookups, profile_parts, features = [], [], {}
    for table in count_tables:
        _, column, feature_name = table.rows.columns
        count_exprs = [col(feature_name)]
        if should_pack:
            count_maps, table = _pack_counts(table, column, feature_name)
            profile_parts.append(count_maps)
            count_exprs.append(try_element_at(f"_{feature_name}", column))
        lookups.append(Lookup(table, ["id_persona", column]))
        features[feature_name] = coalesce(*count_exprs, lit(0))
    if spending:
        features |= spending_features()
        stats = spending.select("id_persona", *SPENDING_STATS)
        if should_pack:
            profile_parts.append(stats.rows)
        else:
            lookups.append(Lookup(stats, ["id_persona"]))
    if profile_parts:
        profiles = reduce(
            lambda left, right: left.join(right, "id_persona", "full"), profile_parts
        )
        lookups.append(Lookup(stage(profiles), ["id_persona"]))
    return lookups, features


def with_ticket_stats(visits: DataFrame, row_id: str = "txn_id") -> DataFrame:
    """Add the average amount and the number of visits with a valid amount for each establishment name."""
    amount = finite(col("monto"))
    ticket_stats = visits.groupBy("establecimiento").agg(
        avg(amount).alias("establishment_avg_ticket"),
        count(amount).alias("establishment_popularity"),
    )
    ticket_lookup = Lookup(
        stage(ticket_stats), ["establecimiento"], frequency="establishment_popularity"
    )
    return join_lookups(visits, [ticket_lookup], row_id)


def _pack_counts(
    counts: Sized, column: str, feature_name: str
) -> tuple[DataFrame, Sized]:
    """Return a value-to-count map per member, and the unpacked rows of members exceeding `_MAX_PACKED_VALUES`."""
    cardinalities = counts.rows.groupBy("id_persona").count()
    overflow_ids = stage(
        cardinalities.where(col("count") > _MAX_PACKED_VALUES).select("id_persona")
    )
    packable = lookup(
        counts.rows.where(isnotnull(column)), overflow_ids, ["id_persona"], "left_anti"
    )
    count_map = map_from_entries(collect_list(struct(column, feature_name))).alias(
        f"_{feature_name}"
    )
    return packable.groupBy("id_persona").agg(count_map), stage(
        lookup(counts.rows, overflow_ids, ["id_persona"], "left_semi")
    )
