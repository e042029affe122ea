"""Row replication that scales to very large repeat counts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, least, lit, sequence

from postwharf.session import get_shuffle_partitions

_COPIES_PER_BLOCK = 1024


def replicate_rows(df: DataFrame, num_copies: Column, index_col: str) -> DataFrame:
    """Repeat each row ``num_copies`` times, with a 1-based copy index in ``index_col``.

    Copies are generated in blocks that are repartitioned across tasks, so a row with a large count does not cause skew.
    """
    with_counts = df.withColumn("_count", num_copies).filter(col("_count") > 0)
    blocks = with_counts.withColumn(
        "_first", explode(sequence(lit(1), "_count", lit(_COPIES_PER_BLOCK)))
    )
    repartitioned = blocks.repartition(
        get_shuffle_partitions(df.sparkSession), *blocks.columns
    )
    copy_indices = sequence(
        "_first", least(col("_first") + _COPIES_PER_BLOCK - 1, "_count")
    )
    return repartitioned.withColumn(index_col, explode(copy_indices)).drop(
        "_count", "_first"
    )
