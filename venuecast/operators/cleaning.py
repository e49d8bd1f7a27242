"""The cleaning pipeline from raw extracts to clean visits, with row counts after each step."""

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, when

from venuecast.core.lookup import Salts, lookup
from venuecast.core.staging import (
    Sized,
    materialize,
    create_local_df,
    ensure_parallelism,
    stage,
)
from venuecast.functions.numbers import parse_whole
from venuecast.operators.extracts import (
    Dimensions,
    has_name_and_chain,
    has_specialty_and_location,
    prepare_establishments,
    prepare_members,
    cast_transactions,
)
from venuecast.operators.filtering import MIN_GROUP_ROWS, OutlierFilter
from venuecast.operators.frequencies import count_combinations
from venuecast.operators.names import normalize_text, with_canonical
from venuecast.schemas import (
    RAW_ESTABLISHMENTS,
    RAW_MEMBERS,
    TENURE_COLUMN,
    conform_to_schema,
)
from venuecast.session import run_concurrently

_FILTER_STEPS = {"city": "ciudad", "chain": "cadena", "name": "establecimiento"}
# Number of dimension rows matching each join key; null if there is no match.
_ID_COUNT_COLUMNS = ("id_persona_copies", "id_establecimiento_copies")


class TransactionCleaner:
    """Cleans raw transactions in two passes, without materialising the wide joined table.

    Text is normalised, aliased and filtered on the member and establishment tables, where each value occurs
    once rather than once per transaction. The first pass joins only ids, to build the grouped counts used to fit
    the filters and derive all row counts. The second joins the transactions to the filtered dimensions.
    """

    def __init__(
        self,
        raw_df: DataFrame,
        raw_members: DataFrame,
        raw_establishments: DataFrame,
        aliases: DataFrame,
    ):
        self._spark = raw_df.sparkSession
        self._transactions = cast_transactions(ensure_parallelism(raw_df))
        self._salts = Salts(
            self._transactions, [["id_persona"], ["id_establecimiento"]], "txn_id"
        )
        members, establishments, duplicate_members, duplicate_establishments = (
            run_concurrently(
                self._spark,
                lambda: _clean_members(raw_members),
                lambda: _clean_establishments(raw_establishments, aliases),
                lambda: _count_duplicate_ids(
                    conform_to_schema(raw_members, RAW_MEMBERS), "id_persona"
                ),
                lambda: _count_duplicate_ids(
                    conform_to_schema(raw_establishments, RAW_ESTABLISHMENTS),
                    "id_establecimiento",
                ),
            )
        )
        self._dimensions = Dimensions.of(
            _with_id_counts(members, duplicate_members),
            _with_id_counts(establishments, duplicate_establishments),
        )
        self._cells = materialize(self._count_cells())
        self._filter = OutlierFilter.fit(self._cells.where("is_complete"))

    def clean_rows(self) -> DataFrame:
        """Return the clean visits. Duplicate member or establishment ids fan a transaction out to multiple rows."""
        filtered_dimensions = Dimensions.of(
            self._filter.apply(self._dimensions.members.rows),
            self._filter.apply(self._dimensions.establishments.rows),
        )
        visits = filtered_dimensions.extend(self._transactions, self._salts)
        return normalize_text(visits, columns=["especialidad", "localizacion_externa"])

    def attrition(self) -> DataFrame:
        """Return row counts before and after each of the seven steps. `removed` is negative if a step adds rows."""
        steps = [
            (
                step_no,
                step,
                before,
                after,
                before - after,
                100 * (before - after) / before if before else None,
            )
            for step_no, ((_, before), (step, after)) in enumerate(
                pairwise(self.row_counts().items()), start=1
            )
        ]
        schema = "step_no int, step string, rows_before long, rows_after long, removed long, removed_pct double"
        return create_local_df(self._spark, steps, schema)

    def row_counts(self) -> dict[str, int]:
        """Return the raw row count, followed by the row count after each step."""
        n_rows = col("n_rows")
        is_complete = col("is_complete")
        # A transaction is counted once per matching (member, establishment) row pair, so divide out the join fan-out.
        by_fanout = (
            self._cells.groupBy(*_ID_COUNT_COLUMNS)
            .agg(F.sum(n_rows))
            .toDF("members", "branches", "n")
        )
        totals = [
            by_fanout.selectExpr(
                "sum(n DIV coalesce(members, 1) DIV coalesce(branches, 1)) AS raw",
                "sum(n DIV coalesce(branches, 1)) FILTER (WHERE members > 0) AS members",
                "sum(n) FILTER (WHERE members > 0 AND branches > 0) AS establishments",
            ),
            self._cells.agg(
                F.sum(when(is_complete, n_rows)).alias("required"),
                F.sum(
                    when(is_complete & self._filter.has_usual_tenure(), n_rows)
                ).alias("tenure"),
            ),
            *(
                self._filter.kept[key].rows.agg(F.sum(n_rows).alias(step))
                for step, key in _FILTER_STEPS.items()
            ),
        ]
        results = run_concurrently(self._spark, *(total.first for total in totals))
        return {
            step: count or 0 for row in results for step, count in row.asDict().items()
        }

    def _count_cells(self) -> DataFrame:
        members = self._dimensions.members.select(
            "id_persona", "id_persona_copies", TENURE_COLUMN, "ciudad"
        )
        joined = Dimensions(members, self._dimensions.establishments).join(
            self._transactions, "left", self._salts
        )
        is_complete = (
            isnotnull("id_persona_copies")
            & has_name_and_chain()
            & has_specialty_and_location()
        )
        flagged = joined.withColumn("is_complete", is_complete)
        return count_combinations(
            flagged, ["is_complete", *_ID_COUNT_COLUMNS, TENURE_COLUMN, *MIN_GROUP_ROWS]
        )


def _count_duplicate_ids(raw_df: DataFrame, key: str) -> Sized:
    """Return an extract's duplicate ids with their row counts. The result is expected to be small."""
    id_counts = count_combinations(
        raw_df.select(parse_whole(col(key)).alias(key)), [key]
    )
    return stage(id_counts.where("n_rows > 1").toDF(key, f"{key}_copies"))


def _with_id_counts(df: DataFrame, duplicate_counts: Sized) -> DataFrame:
    key, count_column = duplicate_counts.rows.columns
    return lookup(df, duplicate_counts, [key]).fillna(1, [count_column])


def _clean_members(raw_df: DataFrame) -> DataFrame:
    members = normalize_text(
        ensure_parallelism(prepare_members(raw_df)), null_text="none"
    )
    return members.withColumn(TENURE_COLUMN, col(TENURE_COLUMN).try_cast("long"))


def _clean_establishments(raw_df: DataFrame, aliases: DataFrame) -> DataFrame:
    normalized = normalize_text(
        prepare_establishments(raw_df), lower_case=["establecimiento"]
    )
    aliased = with_canonical(normalized, aliases, "establecimiento")
    return aliased.select(
        "id_establecimiento", "cadena", col("canonical").alias("establecimiento")
    )
