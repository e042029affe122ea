"""Staging table maintenance: register landed files for querying, and compact them."""

from collections.abc import Collection
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, lit

from postwharf.functions.clock import hour_partition_columns
from postwharf.functions.measures import total
from postwharf.plans.layout import COMPACTED_STAGING, STAGING
from postwharf.schemas import HOUR_KEY
from postwharf.session import overriding
from postwharf.sources.deliveries import split_at_timestamp, split_into_intervals
from postwharf.sources.inputs import STAGED_POSTS
from postwharf.sources.scratch import materialize
from postwharf.sources.tables import Partition, Table, Warehouse

__all__ = ["landing_compaction", "staging_table_register"]

TARGET_FILE_BYTES = 128 * 1024**2


def compact(
    source: Table,
    target: Table,
    target_file_bytes: int,
    hours: Collection[Partition] | None = None,
) -> None:
    """Deduplicate and compact ``source`` into ``target``, for all hourly partitions or only the given ``hours``.

    The source is never modified, so an interrupted run loses no data. File sizes are estimated from compressed
    shuffle bytes, and output files end up somewhat below the target size.
    """
    with overriding(
        source.spark,
        {"spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_file_bytes)},
    ):
        target.replace_partitions(source.read(hours).distinct())


def staging_table_register(
    spark: SparkSession,
    data_dir: str,
    second_delivery_from: datetime = datetime(2024, 1, 1, tzinfo=UTC),
) -> DataFrame:
    """Write landing files in two batches, and report the external staging table's hourly counts after each.

    The files are written to a new warehouse. Late-arriving records in the second batch appear in the earlier
    partitions that match their event time.
    """
    staging = Warehouse.fresh(spark).table(STAGING)
    batches = split_at_timestamp(
        STAGED_POSTS.read(spark, data_dir), "landed_at", second_delivery_from
    )
    reports = []
    for batch_number, batch in enumerate(batches, start=1):
        staging.deliver(batch.select("*", *hour_partition_columns()))
        staging.sync()
        by_hour = spark.table(staging.name).groupBy(
            lit(batch_number).alias("delivery"), *HOUR_KEY
        )
        counts = by_hour.agg(
            count("*").alias("visible_rows"),
            count_distinct("tweet_id").alias("num_tweets"),
        )
        reports.append(materialize(counts))
    return reduce(DataFrame.unionByName, reports)


def landing_compaction(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    target_file_bytes: int = TARGET_FILE_BYTES,
    deliveries: int = 3,
) -> DataFrame:
    """Deduplicate and compact the staging table's small files, and report row and file counts per hour.

    If the warehouse has no staging files yet, the staged posts are first appended in ``deliveries`` batches.
    """
    warehouse = warehouse or Warehouse.fresh(spark)
    staging = warehouse.table(STAGING)
    compacted = warehouse.table(COMPACTED_STAGING)
    if staging.is_new():
        for batch in split_into_intervals(
            STAGED_POSTS.read(spark, data_dir), "landed_at", deliveries
        ):
            staging.append(batch.select("*", *hour_partition_columns()))
    compact(staging, compacted, target_file_bytes)

    rows_before = staging.read().groupBy(*HOUR_KEY).agg(count("*").alias("rows_before"))
    rows_per_file = (
        compacted.read()
        .groupBy(*HOUR_KEY, "_metadata.file_name")
        .agg(count("*").alias("rows_after"))
    )
    combined = rows_before.unionByName(rows_per_file, allowMissingColumns=True)
    return combined.groupBy(*HOUR_KEY).agg(
        total("rows_before").alias("rows_before"),
        total("rows_after").alias("rows_after"),
        count("file_name").alias("files_after"),
    )
