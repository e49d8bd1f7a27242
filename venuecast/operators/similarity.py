"""Cosine similarity joins over sparse vectors that avoid an all-pairs comparison.

Two vectors form a candidate pair only if they share a signature. Exact signatures use prefix filtering (Bayardo,
Ma and Srikant, 2007): under a global feature order, the first feature that two similar vectors share occurs early
in both. A skewed signature is extended to the first two shared features, and so on; if it remains skewed, it is
split into blocks. Two upper bounds prune most candidates inside the join, and the exact cosine similarity is
computed for the rest.

A *posting* is one vector indexed under one of its signatures. A *probe* is a posting that must be compared with
the signature's other postings; two non-probe postings are never compared. A feature's *mass* is its squared
weight in a unit vector.
"""

import math
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    get,
    greatest,
    isnull,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from venuecast.core.lookup import Lookup, lookup, join_lookups
from venuecast.core.staging import Sized, materialize, materialize_with_metrics, stage
from venuecast.operators.components import connected_components
from venuecast.operators.vectors import (
    BITMAP_WORDS,
    BITMAPS,
    band_signatures,
    dot_products,
    find_best_match_candidates,
    summarise,
)
from venuecast.session import PAIR_BLOCK_ROWS, get_shuffle_partitions, get_size_limit

_SUMMARY_COLUMNS = ("id", "size", "heavy_mass", *BITMAPS)
_SUMMARY_SCHEMA = (
    f"size long, heavy_mass double, {', '.join(f'{name} long' for name in BITMAPS)}"
)
# A posting with more possible extensions than this keeps its signature and is compared with all others under it.
_MAX_CONTINUATIONS = 64
_COMMON_POSTINGS = 16
_ENTRIES_PER_TASK = 2_000_000


class VectorIndex:
    """An index of materialized sparse vectors for similarity joins at a given threshold.

    `entries_df` has one row per `id` and `feature`, with a `weight` and the feature's `priority`. Priorities do
    not affect the result, but the join is fastest when rare, high-weight features have the lowest values.
    """

    def __init__(self, entries_df: DataFrame, threshold: float):
        self._spark = entries_df.sparkSession
        self._threshold = threshold
        self._least_mass = threshold**2 - 1e-9
        self._block_rows = get_size_limit(self._spark, PAIR_BLOCK_ROWS)
        sorted_entries = sort_array(
            collect_list(
                struct("priority", xxhash64("feature").alias("feature"), "weight")
            )
        )
        vectors_df = entries_df.groupBy("id").agg(sorted_entries.alias("entries"))
        vectors_df = vectors_df.selectExpr(
            "id", "entries.feature AS features", "entries.weight AS weights"
        )
        schema = f"id long, features array<long>, weights array<double>, rests array<double>, {_SUMMARY_SCHEMA}"
        self._vectors = stage(
            vectors_df.mapInArrow(lambda batches: map(summarise, batches), schema)
        )

    def all_pairs(self) -> DataFrame:
        """Return every pair of ids `a` < `b` whose `similarity` exceeds the threshold."""
        return self._verify(self._meet(*self._exact_postings()))

    def best_partners(self, tolerance: float) -> DataFrame:
        """For each negative id `a`, return the best non-negative match `b` above the threshold and its `similarity`.

        Similarities within `tolerance` of the maximum count as ties, which are broken by the smallest id. A tile
        in which many pairs pass the bounds, as with near-duplicates, is compared in full within one task and
        emits only its best candidates.
        """
        probes, targets = self._tiles(*self._exact_postings(), side=col("id") < 0)
        candidates = self._join_tiles(probes, targets)
        threshold = self._threshold
        dense_tiles = stage(
            candidates.groupBy("tile")
            .count()
            .where(col("count") > self._block_rows)
            .select("tile")
        )
        pairs = self._verify(
            lookup(candidates, dense_tiles, ["tile"], "left_anti")
            if dense_tiles.n_rows
            else candidates
        )
        if dense_tiles.n_rows:
            tile_members = probes.select("tile", "id").union(
                targets.select("tile", "id")
            )
            dense_members = lookup(
                tile_members, dense_tiles, ["tile"], "left_semi", "id"
            )
            vectors = lookup(
                dense_members,
                self._vectors.select("id", "features", "weights"),
                ["id"],
                "inner",
                "tile",
            )
            tiles = vectors.repartition(
                get_shuffle_partitions(self._spark), "tile"
            ).groupBy("tile")
            best_candidates = tiles.applyInArrow(
                lambda tile: find_best_match_candidates(tile, threshold, tolerance),
                pairs.schema,
            )
            pairs = pairs.union(materialize(best_candidates))
        max_similarities = stage(
            pairs.groupBy("a").agg(F.max("similarity").alias("greatest"))
        )
        tied_pairs = lookup(pairs, max_similarities, ["a"], row_id="b").where(
            col("similarity") >= col("greatest") - tolerance
        )
        return tied_pairs.groupBy("a").agg(
            F.min("b").alias("b"), min_by("similarity", "b").alias("similarity")
        )

    def linking_pairs(self) -> DataFrame:
        """Return a subset of `all_pairs` with the same connected components.

        This avoids quadratic work on large groups of near-duplicates. When there are many comparisons, the
        postings of each common signature are first compared with a single pivot posting. Vectors connected in
        that pass do not need to be compared again.
        """
        postings, skewed_signatures = self._exact_postings()
        common_signatures = self._crowds(
            postings, min(_COMMON_POSTINGS, self._block_rows)
        )
        n_comparisons = (
            common_signatures.rows.agg(
                F.sum(col("n_all").cast("double") * col("n_probes"))
            ).first()[0]
            or 0
        )
        if n_comparisons <= self._block_rows**2:
            return self._verify(self._meet(postings, skewed_signatures))

        common_postings = materialize(
            lookup(postings, common_signatures, ["signature"], "inner", "id")
        )
        pivot_postings = common_postings.withColumn(
            "is_probe", col("id") == col("pivot")
        ).select(*postings.columns)
        pivot_pairs = self._verify(
            self._meet(pivot_postings, self._crowds(pivot_postings))
        )
        postings = _prune_connected_probes(
            postings, common_postings, stage(connected_components(pivot_pairs))
        )
        return pivot_pairs.union(
            self._verify(self._meet(postings, self._crowds(postings)))
        )

    def most_pairs(self) -> DataFrame:
        """Approximate `all_pairs` with high recall using MinHash LSH. Bucket sizes do not depend on feature frequency."""

        def add_bands(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return (
                batch.select(_SUMMARY_COLUMNS).append_column(
                    "bands", band_signatures(batch)
                )
                for batch in batches
            )

        schema = f"id long, {_SUMMARY_SCHEMA}, bands array<long>"
        banded_df = materialize(
            self._vectors.rows.drop("rests").mapInArrow(add_bands, schema)
        )
        postings = banded_df.selectExpr(
            *_SUMMARY_COLUMNS,
            "explode(bands) AS signature",
            "1D AS reach",
            "true AS is_probe",
        )
        return self._verify(self._meet(postings, self._crowds(postings)))

    def _exact_postings(self) -> tuple[DataFrame, Sized]:
        """Return postings that make every similar pair a candidate, along with their skewed signatures."""
        empty_prefix = {
            "signature": lit(0).cast("long"),
            "n_passed": lit(0),
            "held": lit(0.0),
        }
        postings = self._lengthen(self._vectors.rows.withColumns(empty_prefix))
        skewed_signatures = self._crowds(postings)
        if not skewed_signatures.n_rows:
            return postings, skewed_signatures
        postings = self._thin_out(postings, skewed_signatures)
        return postings, self._crowds(postings)

    def _lengthen(self, postings: DataFrame) -> DataFrame:
        """Extend each signature once per later feature that could be the next one shared with a similar vector.

        `held` is the mass of the signature's features. `reach` is an upper bound on the mass that a vector can
        share with another whose first shared features are exactly those.
        """
        signature_mass = col("held")
        suffix_masses = col("rests")
        position = col("at")
        prefix_length = size(
            F.filter(
                suffix_masses,
                lambda suffix_mass: signature_mass + suffix_mass > self._least_mass,
            )
        )
        can_extend = col("n_passed") < col("n_reachable")
        next_positions = explode(
            when(can_extend, sequence("n_passed", col("n_reachable") - 1))
        )
        extended_mass = (
            signature_mass + col("weights")[position] * col("weights")[position]
        )
        mass_beyond_limit = coalesce(
            get(suffix_masses, position + 1 + _MAX_CONTINUATIONS), lit(0.0)
        )
        return (
            postings.withColumn("n_reachable", prefix_length)
            .withColumn("at", next_positions)
            .select(
                *_SUMMARY_COLUMNS,
                col("signature").alias("parent"),
                xxhash64("signature", col("features")[position]).alias("signature"),
                (position + 1).alias("n_passed"),
                extended_mass.alias("held"),
                (signature_mass + suffix_masses[position]).alias("reach"),
                (extended_mass + mass_beyond_limit > self._least_mass).alias(
                    "must_stay"
                ),
                lit(True).alias("is_probe"),
            )
        )

    def _crowds(self, postings: DataFrame, size_limit: int | None = None) -> Sized:
        """Return signatures with more than `size_limit` postings (default: the block size), each with a `pivot`."""
        signature_stats = postings.groupBy("signature").agg(
            count("*").alias("n_all"),
            count_if("is_probe").alias("n_probes"),
            min_by("id", xxhash64("signature", "id")).alias("pivot"),
        )
        return stage(
            signature_stats.where(col("n_all") > (size_limit or self._block_rows))
        )

    def _thin_out(self, postings: DataFrame, skewed_signatures: Sized) -> DataFrame:
        """Reduce skew by extending signatures where doing so at least halves the estimated cost.

        Extending the signatures of near-duplicates would only add comparisons. A posting that cannot be extended
        must still be compared with the others, so they are also retained under the original signature as non-probes.
        """
        vectors = self._vectors.select("id", "features", "weights", "rests")
        skewed_postings = lookup(
            postings, skewed_signatures, ["signature"], "inner", "id"
        )
        extendable_postings = lookup(
            skewed_postings.where("NOT must_stay"),
            vectors,
            ["id"],
            "inner",
            "signature",
        )
        extended_postings = materialize(self._lengthen(extendable_postings))

        n = col("count")
        cost_df = (
            extended_postings.groupBy("parent", "signature")
            .count()
            .groupBy(col("parent").alias("signature"))
        )
        cost_df = cost_df.agg(F.sum(n * (n + self._block_rows / 20)).alias("work"))
        parent_stats = skewed_postings.groupBy("signature").agg(
            count("*").alias("count"), bool_or("must_stay").alias("any_stay")
        )
        signatures_to_split = stage(
            parent_stats.join(cost_df, "signature")
            .where(col("work") < n * (n / 2))
            .select("signature", "any_stay")
        )
        if not signatures_to_split.n_rows:
            return postings

        flagged_postings = lookup(
            postings, signatures_to_split, ["signature"], row_id="id"
        )
        retained_postings = flagged_postings.withColumn(
            "is_probe", isnull("any_stay") | col("must_stay")
        ).where("is_probe OR any_stay")
        extended_postings = lookup(
            extended_postings,
            signatures_to_split.renamed(signature="parent"),
            ["parent"],
            "left_semi",
            "id",
        )
        still_skewed = self._crowds(extended_postings)
        if still_skewed.n_rows:
            extended_postings = self._thin_out(extended_postings, still_skewed)
        return retained_postings.drop("any_stay").unionByName(extended_postings)

    def _meet(self, postings: DataFrame, skewed_signatures: Sized) -> DataFrame:
        """Generate candidate pairs by joining probes to postings with the same signature."""
        return self._join_tiles(*self._tiles(postings, skewed_signatures))

    def _tiles(
        self, postings: DataFrame, skewed_signatures: Sized, side: Column | None = None
    ) -> tuple[DataFrame, DataFrame]:
        """Return the probes and the target postings, each with a `tile` join key.

        For a skewed signature, each tile pairs one block of probes with one block of targets. If `side`, a
        predicate on `id`, is given, a probe shares tiles only with targets on the opposite side.
        """

        def assign_blocks(count_col: str) -> tuple[Column, Column]:
            n_blocks = greatest(
                ceil(col(count_col) / self._block_rows).cast("int"), lit(1)
            )
            return pmod(F.hash("id"), n_blocks), explode(sequence(lit(0), n_blocks - 1))

        (probe_block, all_probe_blocks), (target_block, all_target_blocks) = (
            assign_blocks("n_probes"),
            assign_blocks("n_all"),
        )
        own_side, opposite_side = (
            (lit(True), lit(True)) if side is None else (side, ~side)
        )
        postings_with_counts = lookup(
            postings, skewed_signatures, ["signature"], row_id="id"
        )
        probes = postings_with_counts.where("is_probe").withColumn(
            "column", all_target_blocks
        )
        probes = probes.withColumn(
            "tile", xxhash64("signature", probe_block, "column", opposite_side)
        )
        targets = postings_with_counts.withColumn("row", all_probe_blocks)
        targets = targets.withColumn(
            "tile", xxhash64("signature", "row", target_block, own_side)
        )
        return probes, targets

    def _join_tiles(self, probes: DataFrame, targets: DataFrame) -> DataFrame:
        # The join is far more expensive than its input size suggests, so its partitions must not be coalesced.
        x, y = (
            df.repartition(get_shuffle_partitions(self._spark), "tile")
            for df in (probes, targets)
        )
        join_condition = expr("x.tile = y.tile AND (x.id < y.id OR NOT y.is_probe)")
        candidates = x.alias("x").join(
            y.alias("y").hint("merge"), join_condition & self._may_be_similar()
        )
        id_exprs = ("least(x.id, y.id) AS a", "greatest(x.id, y.id) AS b")
        return candidates.selectExpr("x.tile", *id_exprs, "x.size + y.size AS size")

    def _may_be_similar(self) -> Column:
        """Return a predicate that prunes pairs whose similarity cannot exceed the threshold.

        The squared cosine is at most the product of the two sides' shared masses. A side's shared mass is at most
        its `reach`, and excludes any heavy feature whose bit is unset in the other side's bitmap.
        """

        def bitmap_bound(left: str, right: str) -> Column:
            missing_counts = (
                f"bit_count({left}.heavy_{word} & ~{right}.all_{word})"
                for word in range(BITMAP_WORDS)
            )
            return expr(f"1 - {left}.heavy_mass * ({' + '.join(missing_counts)})")

        passes_prefix_bound = col("x.reach") * col("y.reach") > self._least_mass
        return passes_prefix_bound & (
            bitmap_bound("x", "y") * bitmap_bound("y", "x") > self._least_mass
        )

    def _verify(self, candidates: DataFrame) -> DataFrame:
        """Compute the exact similarity of each candidate pair and keep those above the threshold.

        Pairs are hashed evenly into buckets, and each vector is shuffled once per bucket rather than once per pair.
        """
        threshold = self._threshold

        def filter_similar_pairs(pairs: pa.Table, vectors: pa.Table) -> pa.Table:
            [batch] = vectors.combine_chunks().to_batches()
            similarities = dot_products(
                batch, pairs["a"].to_numpy(), pairs["b"].to_numpy()
            ).clip(max=1)
            return (
                pairs.select(["a", "b"])
                .append_column("similarity", [similarities])
                .filter(similarities > threshold)
            )

        pairs, metrics = materialize_with_metrics(
            candidates.drop("tile").distinct(), n_entries=F.sum("size")
        )
        n_buckets = math.ceil((metrics["n_entries"] or 1) / _ENTRIES_PER_TASK)
        bucket = pmod(xxhash64("a", "b"), lit(n_buckets)).alias("lot")
        required_ids = pairs.select(
            bucket, explode(array("a", "b")).alias("id")
        ).distinct()
        vectors = lookup(
            required_ids,
            self._vectors.select("id", "features", "weights"),
            ["id"],
            "inner",
        )
        cogrouped = (
            pairs.select(bucket, "a", "b")
            .groupBy("lot")
            .cogroup(vectors.groupBy("lot"))
        )
        return materialize(
            cogrouped.applyInArrow(
                filter_similar_pairs, "a long, b long, similarity double"
            )
        )


def _prune_connected_probes(
    postings: DataFrame, common_postings: DataFrame, components: Sized
) -> DataFrame:
    """Use only postings outside a signature's largest component as probes, where that reduces the probe count."""
    roots = components.renamed(node="id", root="root")
    root = coalesce("root", "id")
    component_sizes = (
        lookup(common_postings, roots, ["id"])
        .groupBy("signature", "n_all", "n_probes", root.alias("root"))
        .count()
    )
    prunable_components = component_sizes.where(
        col("n_all") - col("count") < col("n_probes")
    )
    largest_components = stage(
        prunable_components.groupBy("signature").agg(
            max_by("root", "count").alias("largest")
        )
    )
    joined_df = join_lookups(
        postings,
        [Lookup(roots, ["id"]), Lookup(largest_components, ["signature"])],
        "id",
    )
    return joined_df.withColumn(
        "is_probe", coalesce(root != col("largest"), "is_probe")
    ).select(*postings.columns)
