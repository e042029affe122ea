"""Exact top-k item similarity from basket co-occurrence, without an all-pairs comparison."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_sort,
    bit_xor,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from postwharf.functions.measures import coalesce_to_zero
from postwharf.operators.joins import lookup_join
from postwharf.operators.ordered import with_running_totals
from postwharf.operators.picking import top_per_key
from postwharf.session import get_shuffle_partitions
from postwharf.sources.scratch import ScratchSpace, materialize

MAX_NARROW_BASKET_SIZE = 32

_TILES_PER_SIDE = 8
# Relaxes the bound slightly so that floating-point error cannot prune a valid candidate.
_TOLERANCE_FACTOR = 1 - 1e-9


def find_most_similar_items(
    baskets: DataFrame, k: int, max_narrow_size: int = MAX_NARROW_BASKET_SIZE
) -> DataFrame:
    """Return each item's top ``k`` partners by Jaccard similarity, breaking ties by ascending partner.

    ``baskets`` must have an array column ``items``. The result has the columns ``item``, ``rank``, ``partner``,
    ``shared`` and ``similarity``.

    Identical baskets are deduplicated and weighted by their count. Baskets of up to ``max_narrow_size`` items are
    exploded into a bounded number of pairs per item. Wider baskets are not exploded into pairs; see ``_WideBaskets``.
    """
    with ScratchSpace(baskets.sparkSession) as scratch:
        normalized = baskets.select(array_sort(array_distinct("items")).alias("items"))
        weighted = scratch.keep(
            normalized.groupBy("items").agg(count("*").alias("weight"))
        )
        members = weighted.select(explode("items").alias("item"), "weight")
        sizes = scratch.keep(members.groupBy("item").agg(F.sum("weight").alias("size")))

        is_wide = size("items") > max_narrow_size
        candidates = _count_narrow_overlaps(weighted.filter(~is_wide))
        if not weighted.filter(is_wide).isEmpty():
            wide = _WideBaskets(weighted.filter(is_wide), sizes, k, scratch)
            initial_top_k = scratch.keep(
                _best(
                    wide.completed(candidates.unionByName(wide.likely_pairs())),
                    sizes,
                    k,
                )
            )
            candidates = initial_top_k.select(*candidates.columns).unionByName(
                wide.completed(wide.challengers(initial_top_k))
            )
            candidates = candidates.groupBy("item", "partner").agg(
                F.max("shared").alias("shared")
            )
        return materialize(
            _best(candidates, sizes, k).select(
                "item", "rank", "partner", "shared", "similarity"
            )
        )


def _best(pairs: DataFrame, sizes: DataFrame, k: int) -> DataFrame:
    with_sizes = lookup_join(
        lookup_join(pairs, sizes, ["item"]),
        sizes.toDF("partner", "partner_size"),
        ["partner"],
    )
    union_size = col("size") + col("partner_size") - col("shared")
    scored = with_sizes.withColumn("similarity", col("shared") / union_size)
    return top_per_key(scored, ["item"], [desc("similarity"), "partner"], k, "rank")


def _count_narrow_overlaps(baskets: DataFrame) -> DataFrame:
    pairs = baskets.withColumn("item", explode("items")).withColumn(
        "partner", explode("items")
    )
    return (
        pairs.filter(col("item") != col("partner"))
        .groupBy("item", "partner")
        .agg(F.sum("weight").alias("shared"))
    )


class _WideBaskets:
    """Computes wide-basket overlaps between families: groups of items that occur in exactly the same wide baskets.

    For equal overlap, the rarer partner has the higher similarity. Only the ``k`` rarest items of a family are
    therefore candidates and, among partners sharing just one wide basket with an item, only that basket's ``k``
    rarest. (Both lists keep ``k + 1`` entries, since they may include the item itself.) These initial pairs give each
    item a lower bound: its k-th highest similarity so far. Only families that share at least two baskets and could
    reach that bound are then paired.
    """

    def __init__(
        self, baskets: DataFrame, sizes: DataFrame, k: int, scratch: ScratchSpace
    ) -> None:
        with_ids = scratch.keep(
            baskets.withColumn("basket", monotonically_increasing_id())
        )
        members = with_ids.select("basket", "weight", explode("items").alias("item"))
        # Two independent 64-bit hashes fingerprint a set of baskets without collecting it.
        digests = (
            bit_xor(xxhash64(lit(seed), "basket")).alias(seed)
            for seed in ("first", "second")
        )
        self._families = scratch.keep(
            members.groupBy("item").agg(struct(*digests).alias("family"))
        )
        members = scratch.keep(
            lookup_join(members, self._families.join(sizes, "item"), ["item"])
        )
        self._present = scratch.keep(
            members.groupBy("family", "basket", "weight").agg(
                F.min("size").alias("size")
            )
        )
        self._rarest_of_basket, self._rarest_of_family = (
            top_per_key(
                members.select(key, "item", "size").distinct(),
                [key],
                ["size", "item"],
                k + 1,
                "place",
            )
            .withColumnRenamed("item", "partner")
            .select(key, "partner")
            for key in ("basket", "family")
        )
        self._k, self._scratch = k, scratch

    def likely_pairs(self) -> DataFrame:
        """Pair each item with the rarest items in its family and in its baskets."""
        candidates = lookup_join(
            self._present, self._rarest_of_basket, ["basket"]
        ).select("family", "partner")
        return self._offered_to_items(
            candidates.union(self._rarest_of_family).distinct()
        )

    def challengers(self, top_k: DataFrame) -> DataFrame:
        """Return the candidate pairs that could still enter the current ``top_k``.

        Uses prefix filtering, with baskets ordered by ascending size. The overlap of two families is at most the
        smaller of their remaining weights from their first common basket onwards, so each family only probes with a
        prefix of its baskets, which never includes the last one.
        """
        bound = _TOLERANCE_FACTOR * when(
            count("*") == self._k, F.min("similarity")
        ).otherwise(0)
        bounds = (
            top_k.groupBy("item", "size")
            .agg(bound.alias("bound"))
            .join(self._families, "item")
            .groupBy("family")
        )
        thresholds = bounds.agg(
            F.min("bound").alias("bound"),
            F.min(col("bound") * col("size")).alias("need"),
        )

        family_counts = self._present.groupBy("basket").agg(count("*").alias("crowd"))
        reverse_order = [desc("crowd"), "basket"]
        ordered = with_running_totals(
            lookup_join(self._present, family_counts, ["basket"]),
            ["family"],
            reverse_order,
            ["weight"],
        )
        prefixes = ordered.withColumnRenamed("running_weight", "left").filter(
            col("left") > col("weight")
        )
        asking = lookup_join(prefixes, thresholds, ["family"]).filter(
            col("left") >= col("need")
        )
        answering = prefixes.select("basket", "family", "left", "size")
        answering = answering.toDF("basket", "other", "other_left", "other_size")

        max_overlap = least("left", "other_left")
        can_reach_bound = max_overlap * (1 + col("bound")) >= col("bound") * (
            col("size") + col("other_size")
        )
        matches = _meet_in_tiles(
            asking, answering, can_reach_bound & (col("family") != col("other"))
        )
        matches = matches.select("family", "other").distinct()
        return self._offered_to_items(
            lookup_join(
                matches, self._rarest_of_family.toDF("other", "partner"), ["other"]
            )
        )

    def completed(self, pairs: DataFrame) -> DataFrame:
        """Deduplicate the pairs and add their wide-basket overlap to their narrow-basket overlap."""
        pairs = pairs.groupBy("item", "partner").agg(F.max("shared").alias("shared"))
        enriched = lookup_join(
            lookup_join(pairs, self._families, ["item"]),
            self._families.toDF("partner", "other"),
            ["partner"],
        )
        enriched = self._scratch.keep(enriched)
        pair_baskets = lookup_join(
            enriched.select("family", "other").dropna().distinct(),
            self._present,
            ["family"],
            "inner",
        )
        common_baskets = pair_baskets.join(
            self._present.withColumnRenamed("family", "other"),
            ["other", "basket"],
            "left_semi",
        )
        overlaps = common_baskets.groupBy("family", "other").agg(
            F.sum("weight").alias("wide")
        )
        shared = col("shared") + coalesce_to_zero("wide")
        return lookup_join(enriched, overlaps, ["family", "other"]).select(
            "item", "partner", shared.alias("shared")
        )

    def _offered_to_items(self, candidates: DataFrame) -> DataFrame:
        pairs = lookup_join(self._families, candidates, ["family"], "inner").filter(
            col("item") != col("partner")
        )
        return pairs.select("item", "partner", lit(0).alias("shared"))


def _meet_in_tiles(
    asking: DataFrame, answering: DataFrame, condition: Column
) -> DataFrame:
    """Join on basket, salting both sides into a grid of tiles to spread each basket across tasks."""
    all_salts = explode(sequence(lit(0), lit(_TILES_PER_SIDE - 1)))
    left = asking.withColumns(
        {"row": pmod(F.hash("family"), lit(_TILES_PER_SIDE)), "column": all_salts}
    )
    right = answering.withColumns(
        {"row": all_salts, "column": pmod(F.hash("other"), lit(_TILES_PER_SIDE))}
    )
    join_keys = ["basket", "row", "column"]
    return (
        left.repartition(get_shuffle_partitions(asking.sparkSession), *join_keys)
        .join(right, join_keys)
        .filter(condition)
    )
