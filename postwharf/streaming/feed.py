"""Streaming feed that converts search responses to JSON lines and lands them in the staging table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from postwharf.plans.collection import RECORDS, REJECTED, write_lines
from postwharf.plans.layout import STAGING
from postwharf.schemas import RAW_RESPONSE, STRING, struct
from postwharf.sources import files
from postwharf.sources.deliveries import deliver_once, delivery_glob, split_backlog
from postwharf.sources.inputs import API_RESPONSES, stream_lines
from postwharf.sources.lease import await_lease_release, start_with_lease
from postwharf.sources.streams import await_all_terminated, start_foreach_batch
from postwharf.sources.tables import Warehouse
from postwharf.streaming.landing import running_landing

__all__ = ["response_feed_run"]

FEED = "feed"


def start_feed(
    responses: DataFrame,
    feed_dir: str,
    checkpoint: str,
    every: str | None = None,
    batches: int = 3,
) -> StreamingQuery:
    """Start a query that writes each micro-batch of ``responses`` to ``feed_dir`` as lines and rejected responses.

    Deliveries are named by batch ID, so replays are idempotent.
    """
    spark = responses.sparkSession

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        for index, chunk in enumerate(split_backlog(batch_df, "fetched_at", batches)):
            deliver_once(
                spark, feed_dir, f"{batch_id:010}-{index}", partial(write_lines, chunk)
            )

    return start_with_lease(
        spark,
        checkpoint,
        lambda: start_foreach_batch(responses, publish_batch, checkpoint, every),
    )


def stream_feed_lines(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Read a feed's record lines as a stream."""
    return stream_lines(
        spark, path=files.join(delivery_glob(feed_dir), f"kind={RECORDS}")
    )


def read_rejected_responses(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Read the failed and malformed responses that a feed rejected, with their ``outcome``."""
    schema = struct(RAW_RESPONSE, outcome=STRING)
    lines = (
        spark.read.schema(schema)
        .option("recursiveFileLookup", "true")
        .json(files.make_folder(spark, feed_dir))
    )
    return lines.filter(lines["_metadata.file_path"].contains(f"/kind={REJECTED}/"))


def response_feed_run(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    every: str | None = None,
    batches: int = 3,
    feed_folder: str | None = None,
    feed_checkpoint: str | None = None,
    landing_checkpoint: str | None = None,
) -> DataFrame:
    """Convert search responses to JSON lines as they arrive, and land those lines with a second stream.

    Earlier lines and rejected responses are retained, and a restart neither loses nor duplicates data. A multi-day
    backlog is processed in up to ``batches`` batches. The feed directory and both checkpoints default to locations
    in the warehouse.
    """
    warehouse = warehouse or Warehouse.fresh(spark)
    feed_dir = feed_folder or warehouse.folder(FEED)
    checkpoint = feed_checkpoint or warehouse.checkpoint(FEED)
    feed_query = start_feed(
        API_RESPONSES.stream(spark, data_dir), feed_dir, checkpoint, every, batches
    )
    try:
        if not every:
            await_all_terminated(feed_query)
        with running_landing(
            stream_feed_lines(spark, feed_dir), warehouse, every, landing_checkpoint
        ) as landing_query:
            await_all_terminated(feed_query, landing_query)
    finally:
        feed_query.stop()
        await_lease_release(checkpoint)
    staging = warehouse.table(STAGING)
    staging.sync()
    return staging.read()
