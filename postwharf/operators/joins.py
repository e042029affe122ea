"""Join helpers that handle skewed keys."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    least,
    length,
    lit,
    octet_length,
)

# Maximum size for a broadcast hint. The library always measures the data before applying one.
BROADCAST_BYTES = 32 * 1024**2

_BYTES_PER_VALUE = 24
_MAX_ID_RANGES = 24


def lookup_join(
    rows: DataFrame, lookup_table: DataFrame, key: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to ``lookup_table``, which has few rows per key, so that Spark can split skewed keys in ``rows``.

    Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a shuffle and no later
    step relies on the join's partitioning. A plain join to an aggregate reuses the aggregate's partitioning, which
    silently disables this optimization. Null-safe equality hashes differently, which re-enables it. As in a plain
    join, null keys never match.
    """
    return join_null_safe(rows, lookup_table.dropna(subset=list(key)), key, how)


def semi_join(rows: DataFrame, other: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the ``rows`` whose key exists in ``other``, using null-safe equality.

    ``other`` is scanned first to estimate its size, so it should be cheap to read. If its keys fit the broadcast
    threshold, they are broadcast and ``rows`` is not shuffled; otherwise both sides are shuffled.
    """
    keys = other.select(*key)
    return join_null_safe(
        rows, broadcast(keys) if _is_small(keys) else keys.distinct(), key, "left_semi"
    )


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``rows`` fits in ``BROADCAST_BYTES``. This scans it, so it should be cheap to read."""
    return broadcast(rows) if _is_small(rows) else rows


def semi_join_by_id(
    rows: DataFrame, other: DataFrame, column: str, *extra_key_cols: str
) -> DataFrame:
    """Run ``semi_join`` on a key that starts with a non-null id. Ids increase over time, so old files can be skipped.

    The id ranges in ``other`` are pushed down to Parquet, one per id length because ids are compared as strings.
    """
    id_length = least(length(column), lit(_MAX_ID_RANGES))
    id_ranges = other.groupBy(id_length).agg(F.min(column), F.max(column)).collect()
    in_any_range = reduce(
        or_, (col(column).between(low, high) for _, low, high in id_ranges), lit(False)
    )
    return semi_join(rows.filter(in_any_range), other, [column, *extra_key_cols])


def anti_join(rows: DataFrame, other: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the ``rows`` whose key does not exist in ``other``, using null-safe equality."""
    return join_null_safe(rows, other.select(*key), key, "left_anti")


def estimate_row_bytes(columns: Sequence[str]) -> Column:
    """Estimate the broadcast size in bytes of a row with these columns, erring on the high side."""
    concatenated = concat_ws("", *(col(name).cast("string") for name in columns))
    return octet_length(concatenated).cast("long") + _BYTES_PER_VALUE * len(columns)


def join_null_safe(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    """Join on ``key`` using null-safe equality, keeping the key columns of ``left``."""
    key_aliases = {name: f"_other_{name}" for name in key}
    join_conditions = [
        col(name).eqNullSafe(col(alias)) for name, alias in key_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(key_aliases), join_conditions, how).drop(
        *key_aliases.values()
    )


def _is_small(rows: DataFrame) -> bool:
    return (
        rows.agg(F.sum(estimate_row_bytes(rows.columns))).first()[0] or 0
    ) <= BROADCAST_BYTES
