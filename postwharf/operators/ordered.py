"""Lag, lead, running totals and exact quantiles for groups that are too large for one task.

A window function sorts each group in a single task. These operators split each group into ordered buckets that are
processed independently, then combine the results across bucket boundaries using one summary row per bucket.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lag,
    lead,
    max_by,
    min_by,
    row_number,
    spark_partition_id,
    when,
)

from postwharf.functions.clock import MINUTE_SECONDS, periods_since_epoch
from postwharf.functions.measures import coalesce_to_zero
from postwharf.operators.joins import join_null_safe
from postwharf.sources.scratch import materialize

BUCKET_COLUMN = "_piece"


def bucket_by_time(df: DataFrame, time_col: str) -> DataFrame:
    """Assign each row to a one-minute bucket, without a shuffle.

    With one row per key and timestamp, both the bucket size and the number of buckets per key are bounded by time
    alone.
    """
    return df.withColumn(BUCKET_COLUMN, periods_since_epoch(time_col, MINUTE_SECONDS))


def bucket_by_size(
    df: DataFrame, key: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Range-partition the rows by any sort order into buckets sized for a single task.

    Range boundaries are sampled, so the result is materialized to ensure that every consumer sees the same buckets.
    """
    return materialize(
        df.repartitionByRange(*key, *order_by).withColumn(
            BUCKET_COLUMN, spark_partition_id()
        )
    )


def with_neighbours(
    bucketed: DataFrame, key: Sequence[str], order_by: str, value: Column
) -> DataFrame:
    """Add each row's 1-based ``position`` in its group, and the ``previous`` and ``following`` row's ``value``.

    ``order_by`` must be unique within a key, and ``value`` must not be null.
    """
    with_value = bucketed.withColumn("_value", value)
    bucket_summaries = with_value.groupBy(*key, BUCKET_COLUMN).agg(
        min_by("_value", order_by).alias("first"),
        max_by("_value", order_by).alias("last"),
        count("*").alias("size"),
    )
    key_window = Window.partitionBy(*key).orderBy(BUCKET_COLUMN)
    bucket_boundaries = bucket_summaries.select(
        *key,
        BUCKET_COLUMN,
        (F.sum("size").over(key_window) - col("size")).alias("_offset"),
        lag("last").over(key_window).alias("previous"),
        lead("first").over(key_window).alias("following"),
    )
    bucket_window = Window.partitionBy(*key, BUCKET_COLUMN).orderBy(order_by)
    result = with_value.join(bucket_boundaries, [*key, BUCKET_COLUMN]).withColumns(
        {
            "position": col("_offset") + row_number().over(bucket_window),
            "previous": coalesce(lag("_value").over(bucket_window), "previous"),
            "following": coalesce(lead("_value").over(bucket_window), "following"),
        }
    )
    return result.drop("_value", "_offset")


def with_running_totals(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[Column | str],
    sum_cols: Sequence[str],
) -> DataFrame:
    """Add the inclusive cumulative sum ``running_NAME`` and the group total ``total_NAME`` for each of ``sum_cols``.

    ``order_by`` must be unique within a key. If ``key`` is empty, all rows form one group.
    """
    bucketed = bucket_by_size(df, key, order_by)
    bucket_totals = bucketed.groupBy(*key, BUCKET_COLUMN).agg(
        *(F.sum(name).alias(name) for name in sum_cols)
    )
    key_window = Window.partitionBy(*key).orderBy(BUCKET_COLUMN)
    preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    unbounded_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    bucket_offsets = bucket_totals.select(
        *key,
        BUCKET_COLUMN,
        *(
            coalesce_to_zero(F.sum(name).over(preceding_window)).alias(
                f"running_{name}"
            )
            for name in sum_cols
        ),
        *(
            F.sum(name).over(unbounded_window).alias(f"total_{name}")
            for name in sum_cols
        ),
    )
    bucket_window = (
        Window.partitionBy(*key, BUCKET_COLUMN)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return join_null_safe(
        bucketed, bucket_offsets, [*key, BUCKET_COLUMN], "inner"
    ).withColumns(
        {
            f"running_{name}": col(f"running_{name}") + F.sum(name).over(bucket_window)
            for name in sum_cols
        }
    )


def ranked_values(df: DataFrame, key: Sequence[str], value_col: str) -> DataFrame:
    """Build a cumulative histogram for ``value_at``: one row per key and distinct value, with its count in ``rows``."""
    histogram = df.groupBy(*key, value_col).agg(count("*").alias("rows"))
    return with_running_totals(histogram, key, [value_col], ["rows"])


def value_at(value_col: str, position: Column) -> Column:
    """Aggregate ``ranked_values`` output to the value at a 1-based ``position``, which may reference ``total_rows``."""
    return F.min(when(col("running_rows") >= position, col(value_col)))
