"""Exact sparse matrix multiplication. The output is tiled to distribute a hot key's pairs across all tasks."""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    inline,
    isnotnull,
    isnull,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema

from postwharf.operators.contenders import select_top_k_candidate_terms
from postwharf.operators.joins import broadcast_if_small, semi_join, anti_join
from postwharf.operators.picking import top_per_key
from postwharf.session import get_shuffle_partitions
from postwharf.sources.scratch import materialize

# Lets each task drop its tiles' excluded cells locally. Without this, the result is the same but needs a shuffle.
TILE_SETTINGS = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}

_TILE_KEY = ["row_block", "column_block"]
_TILES_PER_TASK = 4

# These two only tune how the work is split; they do not affect results.
_HEAD_SIZE = 256
_ENTRIES_PER_BLOCK = 50_000


def sparse_product(
    left: DataFrame,
    right: DataFrame,
    without: DataFrame | None = None,
    top: int | None = None,
    keep: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Multiply two sparse matrices. Inputs and output are in coordinate format: (``row``, ``column``, ``value``).

    Cells listed in ``without`` as (row, column) are excluded. The cost is that of pairing every entry in a column of
    ``left`` with every entry in the corresponding row of ``right``.

    ``top`` avoids most of that cost by pruning cells that are provably smaller than ``top`` others in their row. All
    remaining cells, including ties, have exact values. Pruning requires inputs that are cheap to read, with positive
    values and no nulls, and uses ``keep`` to materialize intermediate results.
    """
    left = left.toDF("row", "via", "first")
    right = right.toDF("via", "column", "second")
    empty = left.join(right, "via").select("row", "column").limit(0)
    excluded = empty if without is None else without.toDF("row", "column")
    return (
        _multiply_tiled(left, right, excluded)
        if top is None
        else _compute_top_k_candidate_cells(left, right, excluded, top, keep)
    )


def _multiply_tiled(
    left: DataFrame, right: DataFrame, excluded: DataFrame, size_ratio: float = 1.0
) -> DataFrame:
    """Compute all non-excluded cells. Entries are shuffled as arrays, and only to tiles where they have a match.

    ``size_ratio`` is the size of ``left`` relative to ``right``. The larger matrix is split into more blocks, so it is
    replicated less. Tiles are small but compute-heavy, so the partition count is fixed to stop adaptive query
    execution from coalescing them into one task.
    """
    num_partitions = get_shuffle_partitions(left.sparkSession)
    num_tiles = _TILES_PER_TASK * num_partitions
    num_row_blocks = min(math.ceil(math.sqrt(num_tiles * size_ratio)), num_tiles)
    row_block = _block("row", num_row_blocks)
    column_block = _block("column", math.ceil(num_tiles / num_row_blocks))
    left_blocks = left.groupBy("via", row_block).agg(_collect_structs("row", "first"))
    right_blocks = right.groupBy("via", column_block).agg(
        _collect_structs("column", "second")
    )
    block_pairs = (
        left_blocks.join(right_blocks.hint("merge"), "via")
        .drop("via")
        .repartition(num_partitions, *_TILE_KEY)
    )
    entry_pairs = block_pairs.select("*", inline("rows")).select("*", inline("columns"))
    cells = entry_pairs.groupBy(*_TILE_KEY, "row", "column").agg(
        F.sum(col("first") * col("second")).alias("value")
    )
    excluded = (
        excluded.select("*", row_block, column_block)
        .repartition(num_partitions, *_TILE_KEY)
        .hint("shuffle_hash")
    )
    return cells.join(excluded, [*_TILE_KEY, "row", "column"], "left_anti").drop(
        *_TILE_KEY
    )


def _compute_top_k_candidate_cells(
    left: DataFrame,
    right: DataFrame,
    excluded: DataFrame,
    top: int,
    keep: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Compute the cells that may rank in the ``top`` of their row, or all cells for rows that cannot be pruned."""
    long_rows = keep(
        left.groupBy("row").count().where(col("count") > _HEAD_SIZE).select("row")
    )
    long_row_keys = broadcast_if_small(long_rows)
    short_left, short_excluded = (
        anti_join(entries, long_row_keys, ["row"]) for entries in (left, excluded)
    )
    terms = keep(
        _terms(
            short_left,
            right,
            short_excluded,
            top,
            math.ceil(left.count() / _ENTRIES_PER_BLOCK),
        )
    )

    head_terms = terms.where(isnotnull("column") & isnull("via")).select(
        "row", "column", "first"
    )
    tail_terms = terms.join(right, ["via", "column"]).select(
        "row", "column", col("first") * col("second")
    )
    candidates = (
        head_terms.union(tail_terms)
        .groupBy("row", "column")
        .agg(F.sum("first").alias("value"))
    )

    fallback_rows = keep(terms.where(isnull("column")).select("row").union(long_rows))
    fallback_left, fallback_excluded = (
        semi_join(entries, fallback_rows, ["row"]) for entries in (left, excluded)
    )
    return candidates.unionByName(
        _multiply_tiled(
            fallback_left,
            right,
            fallback_excluded,
            (fallback_left.count() + 1) / (right.count() + 1),
        )
    )


def _terms(
    left: DataFrame, right: DataFrame, excluded: DataFrame, top: int, min_blocks: int
) -> DataFrame:
    """Run ``select_top_k_candidate_terms`` per row block, with only the largest entries of matching ``right`` rows."""
    top_entries = top_per_key(
        right, ["via"], [desc("second"), "column"], _HEAD_SIZE, "place"
    )
    tail_bound = (
        when(count("*") == _HEAD_SIZE, F.min("second"))
        .otherwise(0.0)
        .alias("tail_bound")
    )
    heads = top_entries.groupBy("via").agg(
        _collect_structs("column", "second"), tail_bound
    )

    num_blocks = max(min_blocks, get_shuffle_partitions(left.sparkSession))
    joined = (
        left.groupBy("via", _block("row", num_blocks))
        .agg(_collect_structs("row", "first"))
        .join(heads, "via")
    )
    excluded = excluded.select("*", _block("row", num_blocks))
    joined, excluded = (
        df.repartition(num_blocks, "row_block").groupBy("row_block")
        for df in (joined, excluded)
    )
    schema = (
        left.join(right, "via")
        .select("row", "column", "via", col("first").cast("double"))
        .schema.toNullable()
    )
    arrow_schema = to_arrow_schema(schema)
    return joined.cogroup(excluded).applyInArrow(
        lambda block, exclusions: select_top_k_candidate_terms(
            block, exclusions, top, arrow_schema
        ),
        schema,
    )


def _block(axis: str, num_blocks: int) -> Column:
    return pmod(xxhash64(axis), lit(num_blocks)).alias(f"{axis}_block")


def _collect_structs(axis: str, value: str) -> Column:
    return collect_list(struct(axis, value)).alias(f"{axis}s")
