"""Fuzzy matching of establishment names using character n-gram TF-IDF and cosine similarity."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    min_by,
    monotonically_increasing_id,
    regexp_extract_all,
    sqrt,
    struct,
    when,
)

from venuecast.core.lookup import Lookup, lookup, join_lookups
from venuecast.core.ordering import add_row_numbers
from venuecast.core.staging import Sized, measure_size, stage
from venuecast.functions.text import match_key, plain_letters
from venuecast.operators.components import connected_components
from venuecast.operators.frequencies import count_combinations
from venuecast.operators.similarity import VectorIndex
from venuecast.session import get_shuffle_partitions

SIMILARITY_THRESHOLD = 0.78
GRAM_SIZES = (2, 3)
_TIE_TOLERANCE = 1e-9


def distinct_names(rows: DataFrame, column: str = "establecimiento") -> DataFrame:
    """Return each distinct `name`, normalized with `match_key`, and its row count as `n_rows`."""
    spellings = count_combinations(rows.where(isnotnull(column)), [column])
    return spellings.groupBy(match_key(col(column)).alias("name")).agg(
        F.sum("n_rows").alias("n_rows")
    )


def char_tfidf(names: DataFrame) -> DataFrame:
    """Compute the L2-normalized TF-IDF `weight` for each `name` and `gram` (character bigram or trigram)."""
    indexed_names = _with_ids(names)
    weight = col("weight")
    l2_norm = sqrt(F.sum(weight * weight).over(Window.partitionBy("id")))
    normalized = _compute_tfidf_weights(indexed_names).withColumn(
        "weight", weight / l2_norm
    )
    joined = lookup(normalized, indexed_names.select("id", "name"), ["id"], "inner")
    return joined.select("name", col("feature").alias("gram"), "weight")


def similar_pairs(
    names: DataFrame, threshold: float = SIMILARITY_THRESHOLD, exact: bool = True
) -> DataFrame:
    """Return name pairs whose cosine similarity exceeds `threshold`, with their row counts.

    With `exact=False`, the search is approximate and may miss a few pairs.
    """
    indexed_names = _with_ids(names)
    index = VectorIndex(_compute_tfidf_weights(indexed_names), threshold)
    lookups = [
        Lookup(
            indexed_names.renamed(id=side, name=f"name_{side}", n_rows=f"count_{side}"),
            [side],
        )
        for side in ("a", "b")
    ]
    pairs = join_lookups(index.all_pairs() if exact else index.most_pairs(), lookups)
    a, b = (
        struct(col(f"name_{side}").alias("name"), col(f"count_{side}").alias("count"))
        for side in ("a", "b")
    )
    first, second = least(a, b), greatest(a, b)
    return pairs.select(
        first["name"].alias("name_1"),
        second["name"].alias("name_2"),
        "similarity",
        first["count"].alias("count_1"),
        second["count"].alias("count_2"),
    )


def name_clusters(
    names: DataFrame, threshold: float = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Cluster similar names by connected components, using each cluster's most frequent name as `canonical`."""
    indexed_names = _with_ids(names)
    components = connected_components(
        VectorIndex(_compute_tfidf_weights(indexed_names), threshold).linking_pairs()
    )
    assignments = indexed_names.rows.join(components, col("id") == col("node"), "left")
    assignments = assignments.select(
        "name", "n_rows", coalesce("root", "id").alias("root")
    )
    clusters = assignments.groupBy("root").agg(
        min_by("name", struct(-col("n_rows"), "name")).alias("canonical"),
        count("*").alias("cluster_names"),
        F.sum("n_rows").alias("cluster_rows"),
    )
    return lookup(assignments, stage(clusters), ["root"]).drop("root")


def alias_lines(clusters: DataFrame) -> DataFrame:
    """Build a `variant:canonical` `line` for the cleaning job for each name that differs from its canonical name.

    Both sides are normalized with `plain_letters`. If names collide after normalization, the most frequent one's
    mapping is used, breaking ties by smallest name. Lines with an empty side are dropped.
    """
    canonical_name = min_by("canonical", struct(-col("n_rows"), "name"))
    normalized = (
        clusters.groupBy(plain_letters(col("name")))
        .agg(plain_letters(canonical_name))
        .toDF("variant", "canonical")
    )
    aliases = normalized.where(
        "variant != canonical AND variant != '' AND canonical != ''"
    )
    return aliases.select(concat_ws(":", "variant", "canonical").alias("line"))


def match_new_names(
    names: DataFrame, known_names: DataFrame, threshold: float = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Match each new name to the most similar known name, or to null if no similarity exceeds `threshold`."""
    all_names = names.join(
        known_names.select("name", lit(True).alias("is_known")), "name", "full"
    )
    # New names get negative ids. Known ids follow name order, so breaking ties by smallest id picks the smallest name.
    signed_id = col("place") * when(col("is_known"), 1).otherwise(-1)
    indexed_names = measure_size(
        add_row_numbers(all_names, "place", ["name"]).select(
            "name", "n_rows", signed_id.alias("id")
        )
    )

    best_pairs = VectorIndex(
        _compute_tfidf_weights(indexed_names), threshold
    ).best_partners(_TIE_TOLERANCE)
    matches = lookup(
        best_pairs, indexed_names.renamed(id="b", name="known_name"), ["b"], row_id="a"
    ).withColumnRenamed("a", "id")
    joined = indexed_names.rows.where(col("id") < 0).join(matches, "id", "left")
    return joined.select("name", "n_rows", "known_name", "similarity")


def _with_ids(names: DataFrame) -> Sized:
    """Stage names with surrogate ids, so potentially long strings are not carried through explodes and shuffles."""
    return stage(names.withColumn("id", monotonically_increasing_id()))


def _grams(name: Column) -> Column:
    # A regex lookahead extracts overlapping n-grams in one pass; `substring` would rescan the text for each one.
    return concat(
        *(
            regexp_extract_all(name, lit(f"(?s)(?=(.{{{size}}}))."), 1)
            for size in GRAM_SIZES
        )
    )


def _compute_tfidf_weights(indexed_names: Sized) -> DataFrame:
    """Compute TF-IDF per `id` and n-gram (`feature`): count * (ln((1 + N) / (1 + document frequency)) + 1)."""
    names = indexed_names.rows.select("id", "name").repartition(
        get_shuffle_partitions(indexed_names.rows.sparkSession), "id"
    )
    term_counts = (
        names.select("id", explode(_grams(col("name"))).alias("feature"))
        .groupBy("id", "feature")
        .count()
    )
    doc_frequency = count("*")
    ngram_stats = term_counts.groupBy("feature").agg(
        (log((1 + indexed_names.n_rows) / (1 + doc_frequency)) + 1).alias("rarity"),
        # An n-gram repeated within a few long names dominates their vectors, which makes it a good signature.
        (doc_frequency / avg("count") ** 2).alias("priority"),
    )
    joined = lookup(term_counts, stage(ngram_stats), ["feature"], "inner", "id")
    return joined.select(
        "id", "feature", "priority", (col("count") * col("rarity")).alias("weight")
    )
