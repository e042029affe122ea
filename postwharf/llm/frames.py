"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    coalesce,
    col,
    create_map,
    lit,
    make_valid_utf8,
    shiftrightunsigned,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from postwharf.llm.arrays import iter_slices
from postwharf.session import overriding
from postwharf.sources.scratch import ScratchSpace

MAX_SAMPLE_GROUPS = 512

_WORKSPACE_SETTINGS = {
    # A step's shuffle files are never read again once its output is materialized.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Rows can be megabytes in size, so keep row groups small and check their size from the first row.
    "parquet.block.size": str(16 * 1024**2),
    "parquet.page.size.row.check.min": "1",
}


@contextmanager
def workspace(spark: SparkSession) -> Iterator[ScratchSpace]:
    """Yield a ``ScratchSpace`` that cleans up each step's shuffle files once its output is in shared storage."""
    with overriding(spark, _WORKSPACE_SETTINGS), ScratchSpace(spark) as scratch:
        yield scratch


def text_or_empty(column: str) -> Column:
    """Cast the column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def deterministic_uniform(*columns: Column | str) -> Column:
    """Hash the columns to a pseudorandom number in [0, 1) that is stable across task retries."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(2**53)


def make_batched_udf(
    batch_fn: Callable[[pa.Array], dict], ddl: str, max_bytes: int
) -> Callable[[Column], Column]:
    """Build an Arrow UDF that maps a string or binary column to a struct with the schema ``ddl``.

    ``batch_fn`` receives about ``max_bytes`` of whole values per call to bound memory use, and returns the fields.
    """
    return_type = StructType.fromDDL(ddl)
    schema = to_arrow_schema(return_type)

    def apply_in_batches(column: pa.Array) -> pa.Array:
        batches = [
            pa.RecordBatch.from_pydict(batch_fn(column[rows]), schema)
            for rows in iter_slices(column, max_bytes)
        ]
        return pa.concat_arrays([batch.to_struct_array() for batch in batches])

    return arrow_udf(apply_in_batches, return_type)


def sample_per_group(
    df: DataFrame, group_key: Column, sample_size: int, seed: int = 0
) -> DataFrame:
    """Sample up to ``sample_size`` distinct rows per non-null ``group_key``, independent of order and partitioning.

    Rows are downsampled map-side, so only about twice ``sample_size`` rows per group are shuffled. To bound the total
    sample size, raises ``ValueError`` if there are more than ``MAX_SAMPLE_GROUPS`` groups.
    """
    keyed_df = df.select(
        struct("*").alias("row"), group_key.cast("string").alias("group")
    ).dropna(subset="group")
    keyed_df = keyed_df.withColumn("draw", deterministic_uniform(lit(seed), "row"))
    counts = (
        keyed_df.groupBy("group")
        .agg(approx_count_distinct("draw"))
        .orderBy("group")
        .take(MAX_SAMPLE_GROUPS + 1)
    )
    if len(counts) > MAX_SAMPLE_GROUPS:
        raise ValueError(f"Cannot sample more than {MAX_SAMPLE_GROUPS} groups.")
    if not counts:
        return df.limit(0)
    fractions = create_map(
        *(
            lit(value)
            for group, count in counts
            for value in (group, 2.0 * sample_size / count)
        )
    )
    sampled_df = keyed_df.where(col("draw") < fractions[col("group")]).distinct()
    row_number = F.row_number().over(Window.partitionBy("group").orderBy("draw"))
    return (
        sampled_df.withColumn("turn", row_number)
        .where(col("turn") <= sample_size)
        .select("row.*")
    )
