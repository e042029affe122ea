"""Select the top rows per group. Both operators discard rows before the shuffle, so they tolerate skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, struct


def greatest_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return each key with the ``order_by`` columns of its maximum row in that ordering. Nulls sort lowest."""
    return (
        df.groupBy(*key)
        .agg(F.max(struct(*order_by)).alias("_best"))
        .select(*key, "_best.*")
    )


def top_per_key(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``k`` rows per key by ``order_by``, with a 1-based row number in ``rank_col``."""
    ranked = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    )
    return ranked.filter(col(rank_col) <= k)
