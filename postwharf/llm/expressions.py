"""Helpers for array expressions that scale to very long arrays."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    flatten,
    greatest,
    lit,
    sequence,
    size,
    sqrt,
    transform,
    zip_with,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark otherwise recomputes it for each use in a lambda."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of the integer array ``values`` using ``merge``, starting from 0.

    Arrays cannot grow in place, so the scan runs in blocks, reducing the cost from O(n^2) to O(n^1.5).
    """

    def fold(array: Column) -> Column:
        return aggregate(array, lit(0), lambda acc, x: merge(acc, x))

    def split_and_scan(values: Column, block_size: Column) -> Column:
        starts = sequence(lit(1), greatest(size(values), lit(1)), block_size)
        return let(
            transform(starts, lambda start: F.slice(values, start, block_size)),
            scan_blocks,
        )

    def scan_blocks(blocks: Column) -> Column:
        def scan_block(block: Column, prefix: Column) -> Column:
            return transform(
                block, lambda _, i: merge(prefix, fold(F.slice(block, 1, i + 1)))
            )

        def scan_with_prefixes(totals: Column) -> Column:
            return zip_with(
                blocks,
                transform(totals, lambda _, i: fold(F.slice(totals, 1, i))),
                scan_block,
            )

        return flatten(let(transform(blocks, fold), scan_with_prefixes))

    return let(
        values, lambda array: split_and_scan(array, (sqrt(size(array)) + 1).cast("int"))
    )
