"""Land streams of JSON lines and response pages as Parquet, partitioned by each post's creation hour."""

from collections.abc import Iterator
from contextlib import contextmanager, suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit
from pyspark.sql.streaming import StreamingQuery

from postwharf.functions.clock import hour_partition_columns
from postwharf.operators.lines import LANDED, parse_lines, parse_valid_records
from postwharf.operators.merging import append_missing
from postwharf.operators.pages import explode_page_entries, to_post_records
from postwharf.plans.layout import STAGING
from postwharf.schemas import HOUR, HOUR_KEY, INT, LONG, RECORD, STRING, struct
from postwharf.sources.deliveries import (
    deliver_once,
    delivery_glob,
    split_into_intervals,
)
from postwharf.sources.inputs import POST_LINES, SEARCH_PAGES, stream_folder
from postwharf.sources.lease import StreamRunning, await_lease_release, start_with_lease
from postwharf.sources.streams import await_all_terminated
from postwharf.sources.tables import Table, TableSpec, Warehouse
from postwharf.streaming.maintain import maintain_table

__all__ = [
    "land_post_stream",
    "land_posts_validated",
    "landing_restart",
    "stream_page_landing",
]

VALIDATED_STAGING = TableSpec(
    "validated_staging", struct(struct(line_id=LONG), RECORD), HOUR
)
QUARANTINE = TableSpec("quarantine", struct(line_id=LONG, value=STRING, reason=STRING))
PAGE_STAGING = TableSpec(
    "page_staging", struct(struct(page_id=LONG, entry_no=INT), RECORD), HOUR
)


class LineInbox:
    """A warehouse directory that serves as the file source for the landing stream."""

    def __init__(self, warehouse: Warehouse) -> None:
        self._spark = warehouse.spark
        self._folder = warehouse.folder("inbox")

    def deliver(self, name: str, lines: DataFrame) -> None:
        """Publish ``lines`` atomically, unless a delivery with this name already exists."""
        deliver_once(
            self._spark, self._folder, name, lines.write.mode("overwrite").parquet
        )

    def stream(self) -> DataFrame:
        """Read the lines of all existing and future deliveries as a stream."""
        return stream_folder(
            self._spark, delivery_glob(self._folder), POST_LINES.schema
        )


def start_landing(
    lines: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    checkpoint: str | None = None,
) -> StreamingQuery:
    """Start appending one row per line to the warehouse's staging directory. Malformed lines land as nulls.

    The checkpoint defaults to a location in the warehouse. Raises ``StreamRunning`` if a stream in any
    session or process is already using it.
    """
    checkpoint, staging = checkpoint or warehouse.checkpoint(
        STAGING.name
    ), warehouse.table(STAGING)
    records = parse_lines(lines)
    return start_with_lease(
        warehouse.spark,
        checkpoint,
        lambda: staging.append_stream(records, checkpoint, every),
    )


@contextmanager
def running_landing(
    lines: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    checkpoint: str | None = None,
) -> Iterator[StreamingQuery]:
    """Run ``start_landing`` as a context manager.

    On exit, stop the query and wait for its lease to be released, so another process can take over immediately.
    """
    checkpoint = checkpoint or warehouse.checkpoint(STAGING.name)
    query = start_landing(lines, warehouse, every, checkpoint)
    try:
        yield query
    finally:
        query.stop()
        await_lease_release(checkpoint)


def catch_up_landing(
    lines: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    checkpoint: str | None = None,
) -> Table:
    """Land any pending lines, unless the landing stream is already running, and return the staging table."""
    with suppress(StreamRunning), running_landing(
        lines, warehouse, every, checkpoint
    ) as query:
        await_all_terminated(query)
    staging = warehouse.table(STAGING)
    staging.sync()
    return staging


def land_pages(pages: DataFrame, warehouse: Warehouse) -> None:
    """Append the records from pages that have not been landed yet.

    A redelivered page contains the same posts, so deduplication only needs to check the batch's hourly partitions.
    """
    key_columns = ["page_id", "entry_no"]
    records = to_post_records(explode_page_entries(pages), keep=key_columns).distinct()
    append_missing(
        warehouse.table(PAGE_STAGING),
        records.select("*", *hour_partition_columns()),
        key_columns,
    )


def land_post_stream(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    every: str | None = None,
    checkpoint: str | None = None,
) -> DataFrame:
    """Land the stream of JSON lines as typed rows in the staging table, exactly one row per line.

    Duplicate and late lines are kept. A line that is not a single JSON object lands as nulls, and a missing or
    wrongly typed field becomes null.
    """
    lines = POST_LINES.stream(spark, data_dir)
    return catch_up_landing(
        lines, warehouse or Warehouse.fresh(spark), every, checkpoint
    ).read()


def landing_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a restart of the landing stream in a scratch warehouse, and count the landed rows and posts per hour.

    The stream stops after the earlier half of the lines, resumes once the rest has arrived, and runs a third time
    with no new input. The row counts must add up to the number of input lines.
    """
    warehouse = Warehouse.fresh(spark)
    inbox = LineInbox(warehouse)
    for name, lines in zip(
        ("earlier", "later"),
        split_into_intervals(POST_LINES.read(spark, data_dir), "received_at", 2),
    ):
        inbox.deliver(name, lines)
        catch_up_landing(inbox.stream(), warehouse)
    landed_by_hour = (
        catch_up_landing(inbox.stream(), warehouse).read().groupBy(*HOUR_KEY)
    )
    return landed_by_hour.agg(
        count("*").alias("landed_rows"), count_distinct("tweet_id").alias("num_tweets")
    )


def land_posts_validated(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    every: str | None = None,
) -> DataFrame:
    """Land lines that have a post ID and a parseable timestamp, quarantine the rest, and return each line's outcome.

    The quarantine table stores the raw line and the first reason that applies: not_json, no_id or no_time. Each sink
    has its own checkpoint, so neither loses or duplicates a line after a restart.
    """
    warehouse = warehouse or Warehouse.fresh(spark)
    staging = warehouse.table(VALIDATED_STAGING)
    quarantine = warehouse.table(QUARANTINE)
    lines = POST_LINES.stream(spark, data_dir)
    rejected = (
        parse_lines(lines, "tweet_id")
        .filter(col("outcome") != LANDED)
        .withColumnRenamed("outcome", "reason")
    )
    await_all_terminated(
        staging.append_stream(
            parse_valid_records(lines),
            warehouse.checkpoint(VALIDATED_STAGING.name),
            every,
        ),
        quarantine.append_stream(
            rejected, warehouse.checkpoint(QUARANTINE.name), every
        ),
    )
    valid_lines = staging.read().select(
        "line_id", lit(LANDED).alias("outcome"), "tweet_id", "created_at"
    )
    invalid_lines = quarantine.read().select("line_id", col("reason").alias("outcome"))
    return valid_lines.unionByName(invalid_lines, allowMissingColumns=True)


def stream_page_landing(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    every: str | None = None,
) -> DataFrame:
    """Land post records directly from a stream of response pages, dropping duplicate pages however late they arrive."""
    pages = SEARCH_PAGES.stream(spark, data_dir)
    return maintain_table(
        PAGE_STAGING,
        pages,
        lambda df, _, target: land_pages(df, target),
        warehouse,
        every,
    )
