"""Exact Jaccard similarity join on word shingles using vertical partitioning (Rong et al., "Fast and Scalable
Distributed Set Similarity Joins for Big Data Analytics", 2017).

The global shingle ordering is partitioned into fragments, so no task sees two complete sets. Each fragment generates
the candidate pairs whose first common shingle could fall in it, and computes a partial overlap for each candidate.
The partial overlaps are then summed per pair. Only intra-group link counting reassembles a set's fragments.

Candidate generation uses a positional filter. If a set has r shingles left at its first match with another set, their
overlap is at most r, which bounds the size of the other set. That bound is the set's *reach* at this shingle. Shingles
are ordered rarest first, so those from passages shared by many documents are usually pruned.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from postwharf.llm.arrays import factorize, stable_argsort
from postwharf.llm.components import blockwise_connected_components
from postwharf.llm.frames import workspace
from postwharf.llm.shingles import ShingleSets, build_shingle_sets
from postwharf.operators.joins import broadcast_if_small, lookup_join
from postwharf.session import get_shuffle_partitions
from postwharf.sources.scratch import ScratchSpace, materialize
from postwharf.sources.tables import quoted

# Approximate number of nodes per block. A tile compares one block against another.
_TILE_SIZE = 1000
_TILE_KEY = ["key", "block", "other_block"]
# Link counting limits: the approximate maximum keys per block, and the distinct keys per matrix multiplication.
_KEYS_PER_BLOCK = 500_000
_KEYS_PER_STEP = 2048


def jaccard_groups(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    width: int = 5,
    percent: int = 75,
    fragments: int = 8,
    count_links: bool = False,
) -> DataFrame:
    """Group documents into connected components, linking pairs with a Jaccard similarity of at least ``percent``/100.

    Returns one row per input row: the id, ``n_shingles``, ``component_id`` (the group's minimum id), ``n_members``
    (its row count), ``n_copies`` (rows with an identical shingle set), ``text_hash``, and ``kept``, which flags the
    group's first row by id and text hash. Near-duplicates are first linked through a few centre nodes, then only pairs
    still in different groups are compared, so cost is linear in group size and no link between groups is missed.

    ``count_links`` adds ``n_links``, the number of other rows linked to each row, including exact duplicates. This
    compares all pairs of distinct sets in a group. The work is distributed over tiles, and pairs are never shuffled.

    A text with fewer than ``width`` words is one shingle. A null or blank text has no shingles and no links.
    Rows with duplicate ids remain separate rows, null ids sort last, and empty input returns an empty result.
    """
    passthrough_columns = [
        col(id_column).alias("id"),
        _text_hash(text_column).alias("text_hash"),
    ]
    with workspace(documents.sparkSession) as scratch:
        sets = build_shingle_sets(
            documents, text_column, passthrough_columns, width, fragments, scratch
        )
        prefixes = _filter_prefixes(sets.segments, percent)
        groups = blockwise_connected_components(
            _links(
                _generate_centre_pairs(prefixes, percent),
                sets.segments,
                percent,
                scratch,
            )
        )
        cross_group_pairs = _generate_cross_group_pairs(
            _with_group(prefixes, groups), percent, scratch
        )
        cross_group_links = _links(
            cross_group_pairs, sets.segments, percent, scratch
        ).select("source", "target")
        if not cross_group_links.isEmpty():
            groups = blockwise_connected_components(
                groups.toDF("source", "target").unionByName(cross_group_links)
            )
        nodes = _with_group(sets.nodes, groups)
        if count_links:
            nodes = _with_intra_group_link_counts(
                scratch.keep(nodes), sets.segments, percent, scratch
            )
        return materialize(
            _attach_group_summaries(sets, nodes, scratch)
        ).withColumnRenamed("id", id_column)


def jaccard_pairs(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    width: int = 5,
    percent: int = 75,
    fragments: int = 8,
) -> tuple[DataFrame, DataFrame]:
    """Return all links between distinct shingle sets, and the mapping from documents to sets.

    Each set is represented by its minimum document id. The links have ``first_id``, ``second_id``, ``overlap``
    and ``similarity``; the members have each row's id, ``n_shingles``, ``representative_id`` and ``n_links``, the
    number of other rows linked to it, including exact duplicates. Edge cases are handled as in ``jaccard_groups``.
    A group of n near-duplicates has up to n * n / 2 links, so prefer ``jaccard_groups`` if only groups are needed.
    """
    with workspace(documents.sparkSession) as scratch:
        sets = build_shingle_sets(
            documents,
            text_column,
            [col(id_column).alias("id")],
            width,
            fragments,
            scratch,
        )
        ungrouped = _filter_prefixes(sets.segments, percent).withColumn(
            "group", col("node")
        )
        links = _links(
            _generate_cross_group_pairs(ungrouped, percent, scratch),
            sets.segments,
            percent,
            scratch,
        )
        representatives = sets.rows.groupBy("fingerprint").agg(
            F.min("id").alias("representative_id")
        )
        representatives = scratch.keep(
            representatives.join(_with_link_counts(sets.nodes, links), "fingerprint")
        )
        for side in ("source", "target"):
            links = lookup_join(
                links,
                representatives.select("node", "representative_id").toDF(
                    side, f"{side}_id"
                ),
                [side],
            )
        ids = least("source_id", "target_id"), greatest("source_id", "target_id")
        links = links.select(*ids, "overlap", "similarity").toDF(
            "first_id", "second_id", "overlap", "similarity"
        )
        members = lookup_join(sets.rows, representatives, ["fingerprint"]).select(
            "id", "n_shingles", "representative_id", "n_links"
        )
        return materialize(links), materialize(members).withColumnRenamed(
            "id", id_column
        )


def drop_near_duplicates(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    **options: int,
) -> DataFrame:
    """Deduplicate documents to one row per ``jaccard_groups`` group, preserving all columns.

    Ties on both id and text are broken by keeping the greatest row, comparing the columns in order as strings with
    nulls lowest. This makes the result independent of input order.
    """
    groups = jaccard_groups(documents, id_column, text_column, **options)
    canonical_keys = groups.filter("kept").select(
        struct(col(id_column).alias("id"), "text_hash").alias("key")
    )
    join_key = struct(
        col(id_column).alias("id"), _text_hash(text_column).alias("text_hash")
    )
    tiebreaker = array(
        *(
            col(quoted(name)).cast("string")
            for name in documents.drop(text_column).columns
        )
    )
    keyed = documents.select(
        join_key.alias("key"), tiebreaker.alias("others"), struct("*").alias("row")
    )
    row_number = F.row_number().over(Window.partitionBy("key").orderBy(desc("others")))
    deduplicated = keyed.withColumn("turn", row_number).filter(col("turn") == 1)
    return deduplicated.join(canonical_keys, "key", "left_semi").select("row.*")


def _text_hash(text_column: str) -> Column:
    return xxhash64(col(text_column).cast("string"))


def _filter_prefixes(segments: DataFrame, percent: int) -> DataFrame:
    """Apply the prefix filter: keep the keys of each segment where the reach covers the smallest possible match."""
    if not 0 < percent <= 100:
        raise ValueError("percent must lie between 1 and 100.")
    prefix_length = least(
        expr(f"rest - (size * {percent} + 99) DIV 100 + 1"), size("keys")
    ).cast("int")
    return segments.filter(prefix_length > 0).withColumn(
        "keys", F.slice("keys", 1, prefix_length)
    )


def _build_postings(prefixes: DataFrame, percent: int) -> DataFrame:
    """Build the inverted index: one row per ``key`` and ``node``, with the node's ``reach`` at that key."""
    exploded = prefixes.select("*", posexplode("keys").alias("passed", "key"))
    reach = expr(f"(rest - passed) * {100 + percent} DIV {percent} - size")
    return exploded.withColumn("reach", reach).drop(
        "fragment", "keys", "rest", "passed"
    )


def _posting_list_bounds() -> list[Column]:
    """Aggregate a posting list's minimum size and maximum reach over the sets that can be the smaller of a pair."""
    can_be_smaller = col("reach") >= col("size")
    return [
        F.min(when(can_be_smaller, col("size"))).alias("least_size"),
        F.max("reach").alias("most_reach"),
    ]


def _filter_postings_by_bounds(postings: DataFrame, key_stats: DataFrame) -> DataFrame:
    within_bounds = (col("reach") >= col("least_size")) & (
        col("size") <= col("most_reach")
    )
    return lookup_join(postings, key_stats, ["key"], "inner").filter(within_bounds)


def _generate_centre_pairs(prefixes: DataFrame, percent: int) -> DataFrame:
    """Pair each node with its posting list's centre, the likeliest match because its reach most exceeds its size."""
    postings = _build_postings(prefixes, percent)
    # The low-order bits break ties, so all posting lists of a group choose the same centre.
    centrality = (col("reach") - col("size")) * 2**24 + pmod(
        xxhash64("node"), lit(2**24)
    )
    key_stats = postings.groupBy("key").agg(
        max_by("node", centrality).alias("centre"), *_posting_list_bounds()
    )
    return _filter_postings_by_bounds(postings, key_stats).select(
        "node", col("centre").alias("other")
    )


def _generate_cross_group_pairs(
    prefixes: DataFrame, percent: int, scratch: ScratchSpace
) -> DataFrame:
    """Generate all node pairs that differ in ``group`` and are within each other's reach in some posting list.

    At least one node of each pair is outside the list's largest group, which avoids a self-join of that group.
    """
    postings = _build_postings(prefixes, percent)
    group_stats = postings.groupBy("key", "group").agg(
        count("*").alias("members"), *_posting_list_bounds()
    )
    key_stats = group_stats.groupBy("key").agg(
        max_by("group", "members").alias("largest"),
        F.min("least_size").alias("least_size"),
        F.max("most_reach").alias("most_reach"),
        count("*").alias("groups"),
    )
    candidates = scratch.keep(
        _filter_postings_by_bounds(postings, key_stats.filter(col("groups") > 1))
    )
    is_minority = col("group") != col("largest")
    block_counts = candidates.groupBy("key").agg(
        ceil(count("*") / _TILE_SIZE).alias("blocks"),
        ceil(count_if(is_minority) / _TILE_SIZE).alias("other_blocks"),
    )
    candidates = lookup_join(
        candidates,
        broadcast_if_small(scratch.keep(block_counts.filter("blocks > 1"))),
        ["key"],
    )
    minority_postings = _replicate_to_tiles(
        candidates.filter(is_minority), "other_block", "block"
    )
    minority_postings = minority_postings.select(
        *_TILE_KEY, struct("node", "group", "size", "reach").alias("other")
    )
    within_bounds = (col("other.size") <= col("reach")) & (
        col("size") <= col("other.reach")
    )
    pairs = _replicate_to_tiles(candidates, "block", "other_block").join(
        minority_postings.hint("merge"), _TILE_KEY
    )
    pairs = pairs.filter((col("group") != col("other.group")) & within_bounds)
    return pairs.select("node", col("other.node").alias("other"))


def _replicate_to_tiles(
    postings: DataFrame, block_column: str, other_block_column: str
) -> DataFrame:
    """Hash each posting to a block of its list and replicate it for every block on the other side of the join.

    Tiles are small but compute-heavy, so the partition count is explicit; AQE would coalesce them into one task.
    """
    num_blocks, num_other_blocks = (
        greatest(f"{side}s", lit(1)) for side in (block_column, other_block_column)
    )
    tiled = postings.withColumn(block_column, pmod(xxhash64("node"), num_blocks))
    tiled = tiled.withColumn(
        other_block_column, explode(sequence(lit(0), num_other_blocks - 1))
    )
    return tiled.repartition(get_shuffle_partitions(postings.sparkSession), *_TILE_KEY)


def _links(
    proposals: DataFrame, segments: DataFrame, percent: int, scratch: ScratchSpace
) -> DataFrame:
    """Verify candidate pairs by summing their per-fragment overlaps, keeping those that meet the threshold."""
    endpoints = least("node", "other").alias("source"), greatest("node", "other").alias(
        "target"
    )
    pairs = scratch.keep(
        proposals.filter(col("node") != col("other")).select(*endpoints).distinct()
    )
    segment_keys = segments.select("node", "fragment", "size", "keys")
    joined = lookup_join(
        pairs,
        segment_keys.toDF("source", "fragment", "source_size", "source_keys"),
        ["source"],
        "inner",
    )
    joined = lookup_join(
        joined,
        segment_keys.toDF("target", "fragment", "target_size", "target_keys"),
        ["target", "fragment"],
        "inner",
    )
    partial_overlap = size(array_intersect("source_keys", "target_keys"))
    overlaps = joined.groupBy("source", "target", "source_size", "target_size").agg(
        F.sum(partial_overlap).alias("overlap")
    )
    union_size = col("source_size") + col("target_size") - col("overlap")
    matches = overlaps.filter(100 * col("overlap") >= percent * union_size)
    return scratch.keep(
        matches.select(
            "source",
            "target",
            "overlap",
            (col("overlap") / union_size).alias("similarity"),
        )
    )


def _with_link_counts(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``n_links``, treating a link between two sets as linking every row of one to every row of the other."""
    symmetric_links = (
        links.select("source", "target")
        .union(links.select("target", "source"))
        .toDF("node", "other")
    )
    neighbours = lookup_join(
        symmetric_links, nodes.select("node", "copies").toDF("other", "rows"), ["other"]
    )
    with_counts = nodes.join(
        neighbours.groupBy("node").agg(F.sum("rows").alias("rows")), "node", "left"
    )
    return with_counts.withColumn(
        "n_links", col("copies") - 1 + coalesce("rows", lit(0))
    ).drop("rows")


def _with_intra_group_link_counts(
    nodes: DataFrame, segments: DataFrame, percent: int, scratch: ScratchSpace
) -> DataFrame:
    """Add each node's ``n_links``. Links never cross groups, so there is one tile per pair of blocks in a group."""

    def count_tile_links(tile: pa.Table) -> pa.Table:
        return _count_tile_links(tile, percent)

    multi_node_groups = nodes.groupBy("group").count().filter(col("count") > 1)
    members = scratch.keep(
        lookup_join(nodes, multi_node_groups, ["group"], "inner").select(
            "node", "group", "copies"
        )
    )
    member_segments = scratch.keep(
        lookup_join(
            segments.drop("fragment", "rest"),
            broadcast_if_small(members),
            ["node"],
            "inner",
        )
    )
    num_blocks = greatest(
        count_distinct("node") / _TILE_SIZE, F.sum(size("keys")) / _KEYS_PER_BLOCK
    )
    block_counts = broadcast_if_small(
        scratch.keep(
            member_segments.groupBy("group").agg(ceil(num_blocks).alias("blocks"))
        )
    )
    tiled = lookup_join(member_segments, block_counts, ["group"]).withColumn(
        "block", pmod(xxhash64("node"), "blocks")
    )
    tiled = tiled.withColumn(
        "other_block", explode(sequence(lit(0), col("blocks") - 1))
    )
    tiled = tiled.withColumns(
        {"low": least("block", "other_block"), "high": greatest("block", "other_block")}
    )
    tile_key = ["group", "low", "high"]
    tiles = tiled.repartition(
        get_shuffle_partitions(nodes.sparkSession), *tile_key
    ).groupBy(*tile_key)
    neighbour_counts = (
        tiles.applyInArrow(count_tile_links, "node long, rows long")
        .groupBy("node")
        .agg(F.sum("rows").alias("rows"))
    )
    with_counts = nodes.join(neighbour_counts, "node", "left")
    return with_counts.withColumn(
        "n_links", col("copies") - 1 + coalesce("rows", lit(0))
    ).drop("rows")


def _count_tile_links(tile: pa.Table, percent: int) -> pa.Table:
    """For each ``node`` in a tile, count the ``rows`` of other sets in the opposite block that are similar to it."""
    nodes, first_indices, node_indices = np.unique(
        tile["node"].to_numpy(), return_index=True, return_inverse=True
    )
    sizes, copies, blocks = (
        tile[name].to_numpy()[first_indices] for name in ("size", "copies", "block")
    )
    low, high = (
        np.flatnonzero(blocks == tile[side][0].as_py()) for side in ("low", "high")
    )
    keys = tile["keys"].combine_chunks()
    unique_keys, codes = factorize(keys.flatten().to_numpy())
    order = stable_argsort(codes)
    node_indices = np.repeat(node_indices, keys.value_lengths().to_numpy())[order]
    codes = codes[order]
    overlap = np.zeros((len(low), len(high)), np.int64)
    for start in range(0, len(unique_keys), _KEYS_PER_STEP):
        batch = slice(*np.searchsorted(codes, [start, start + _KEYS_PER_STEP]))
        has_key = np.zeros(
            (len(nodes), min(_KEYS_PER_STEP, len(unique_keys) - start)), np.float32
        )
        has_key[node_indices[batch], codes[batch] - start] = 1
        overlap += (has_key[low] @ has_key[high].T).astype(np.int64)
    is_linked = (
        100 * overlap >= percent * (sizes[low, None] + sizes[high] - overlap)
    ) & (low[:, None] != high)
    row_counts = np.zeros(len(nodes), np.int64)
    row_counts[low], row_counts[high] = (
        is_linked @ copies[high],
        copies[low] @ is_linked,
    )
    return pa.table({"node": nodes, "rows": row_counts})


def _with_group(rows: DataFrame, groups: DataFrame) -> DataFrame:
    return (
        lookup_join(rows, groups, ["node"])
        .withColumn("group", coalesce("component", "node"))
        .drop("component")
    )


def _attach_group_summaries(
    sets: ShingleSets, nodes: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    rows = scratch.keep(
        lookup_join(sets.rows, nodes, ["fingerprint"]).drop("fingerprint")
    )
    sort_key = struct(col("id").isNull().alias("unnamed"), "id", "text_hash")
    summaries = rows.groupBy("group").agg(
        F.min(sort_key).alias("first"), count("*").alias("n_members")
    )
    return lookup_join(rows, summaries, ["group"]).select(
        "id",
        "n_shingles",
        col("first.id").alias("component_id"),
        "n_members",
        col("copies").alias("n_copies"),
        "text_hash",
        (sort_key == col("first")).alias("kept"),
        *(["n_links"] if "n_links" in nodes.columns else []),
    )
