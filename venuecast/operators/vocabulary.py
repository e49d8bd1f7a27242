"""Dense label encoding. Vocabularies are stored in a table because name and chain cardinality grows with the data."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, coalesce, col, expr, get, lit

from venuecast.core.lookup import Lookup, join_lookups
from venuecast.core.ordering import add_row_numbers, add_running_totals
from venuecast.core.staging import Sized, alias_columns
from venuecast.functions.constants import long_array, string_array
from venuecast.operators.frequencies import count_combinations, value_counts

MIN_CLASS_ROWS = 10
_MAX_INLINED = 64


def fit_vocabularies(df: DataFrame, null_placeholders: Mapping[str, str]) -> DataFrame:
    """Fit vocabularies in one scan, returning `feature`, `value`, `code` (zero-based, code-point order) and `n_rows`.

    `null_placeholders` maps each feature to the string that represents its nulls as a category.
    """
    filled_df = df.select(
        *(
            coalesce(name, lit(placeholder)).alias(name)
            for name, placeholder in null_placeholders.items()
        )
    )
    counts_df = value_counts(filled_df, list(null_placeholders)).withColumnRenamed(
        "column_name", "feature"
    )
    return add_row_numbers(counts_df, "code", ["value"], ["feature"], start=0).select(
        "feature", "value", "code", "n_rows"
    )


class VocabularyEncoder:
    """Applies fitted vocabularies. Small vocabularies are inlined as expressions; only large ones are joined."""

    def __init__(self, vocabularies: Sized, null_placeholders: Mapping[str, str]):
        self._vocabularies = vocabularies
        self._texts = {
            name: coalesce(name, lit(placeholder))
            for name, placeholder in null_placeholders.items()
        }
        head_entries = sorted(
            vocabularies.rows.where(col("code") <= _MAX_INLINED).collect(),
            key=lambda entry: entry.code,
        )
        entries_by_feature = {
            name: [entry for entry in head_entries if entry.feature == name]
            for name in null_placeholders
        }
        self._inlined = {
            name: entries
            for name, entries in entries_by_feature.items()
            if len(entries) <= _MAX_INLINED
        }
        self._joined = {
            name: self._entries(
                name, value=f"_{name}", code=f"_{name}_code", n_rows=f"_{name}_rows"
            )
            for name in null_placeholders
            if name not in self._inlined
        }

    def join(
        self,
        df: DataFrame,
        row_id: str = "txn_id",
        extra_lookups: Sequence[Lookup] = (),
    ) -> DataFrame:
        """Join the helper columns required by `code` and `n_rows`, along with any `extra_lookups`."""
        keyed_df = df.withColumns(
            {f"_{name}": self._texts[name] for name in self._joined}
        )
        vocab_lookups = [
            Lookup(entries, [f"_{name}"], frequency=f"_{name}_rows")
            for name, entries in self._joined.items()
        ]
        return join_lookups(keyed_df, [*vocab_lookups, *extra_lookups], row_id)

    def code(self, feature: str) -> Column:
        """Return the code for the feature's value, or -1 if it is unseen. Use on the output of `join`."""
        if feature in self._joined:
            return coalesce(f"_{feature}_code", lit(-1))
        values = string_array(entry.value for entry in self._inlined[feature])
        return array_position(values, self._texts[feature]) - 1

    def n_rows(self, feature: str) -> Column:
        """Return the frequency of the feature's value in the fitted data. Use on the output of `join`."""
        if feature in self._joined:
            return coalesce(f"_{feature}_rows", lit(0))
        counts = long_array([0, *(entry.n_rows for entry in self._inlined[feature])])
        return get(counts, self.code(feature).cast("int") + 1)

    def encode(
        self, df: DataFrame, unseen_code: int = 0, row_id: str = "txn_id"
    ) -> DataFrame:
        """Add `<feature>_encoded` for each feature, and `n_unseen`, the count of unseen values mapped to `unseen_code`."""
        code_exprs = {f"{name}_encoded": self.code(name) for name in self._texts}
        encoded_df = self.join(df, row_id).select(
            *df.columns, *alias_columns(code_exprs)
        )
        n_unseen = expr(" + ".join(f"int(`{name}` < 0)" for name in code_exprs))
        filled_codes = {
            name: expr(f"if(`{name}` < 0, {unseen_code}, `{name}`)")
            for name in code_exprs
        }
        return encoded_df.withColumns({"n_unseen": n_unseen, **filled_codes})

    def decode(self, df: DataFrame, feature: str, row_id: str = "txn_id") -> DataFrame:
        """Add `<feature>_decoded` by mapping the codes in `<feature>_encoded` back to their values."""
        encoded_col = f"{feature}_encoded"
        decoded_col = f"{feature}_decoded"
        entries = self._entries(
            feature, code=encoded_col, value=decoded_col, n_rows="_n_fitted"
        )
        return join_lookups(
            df, [Lookup(entries, [encoded_col], frequency="_n_fitted")], row_id
        ).select(*df.columns, decoded_col)

    def _entries(self, feature: str, **renames: str) -> Sized:
        return self._vocabularies.where(col("feature") == feature).renamed(**renames)


def code_columns(features: Sequence[str]) -> list[str]:
    """Return the encoded column name for each feature."""
    return [f"{name}_encoded" for name in features]


def frequent_classes(
    df: DataFrame, label_col: str = "establecimiento", min_rows: int = MIN_CLASS_ROWS
) -> DataFrame:
    """Return the labels with at least `min_rows` rows. `old_code` indexes all labels, `new_code` only those retained."""
    is_frequent = col("n_rows") >= min_rows
    counts_df = add_running_totals(
        count_combinations(df, [label_col]),
        [label_col],
        n_all=lit(1),
        n_kept=is_frequent.cast("long"),
    )
    return counts_df.where(is_frequent).select(
        label_col,
        "n_rows",
        (col("n_all") - 1).alias("old_code"),
        (col("n_kept") - 1).alias("new_code"),
    )
