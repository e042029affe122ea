"""Streaming refresh of the dimension tables and the hourly fact table."""

from pyspark.sql import DataFrame, SparkSession

from postwharf.operators.vocabulary import Vocabulary
from postwharf.plans.hourly import HourlyMart
from postwharf.plans.layout import HOURLY_FACT, STAGING
from postwharf.sources.deliveries import split_backlog
from postwharf.sources.inputs import POST_LINES, STAGED_POSTS, stream_folder
from postwharf.sources.streams import await_all_terminated, start_foreach_batch
from postwharf.sources.tables import Warehouse
from postwharf.streaming.landing import running_landing

__all__ = ["live_warehouse_run", "stream_warehouse_refresh"]


def land_and_refresh_mart(
    lines_df: DataFrame,
    warehouse: Warehouse,
    countries: Vocabulary,
    every: str | None = None,
) -> HourlyMart:
    """Ingest a stream of lines into staging and refresh the mart from the staged files in a second query.

    Ingestion never blocks on a refresh. With a trigger interval, both queries run concurrently until stopped;
    without one, they run sequentially and process all available data.
    """
    mart = HourlyMart(warehouse, countries)
    staging_table = warehouse.table(STAGING)
    with running_landing(lines_df, warehouse, every) as landing_query:
        # A file stream infers its partition columns at startup, so wait until at least one file has been staged.
        while not landing_query.awaitTermination(timeout=1):
            if every and staging_table.read().inputFiles():
                break
        staged_df = stream_folder(
            warehouse.spark, staging_table.location, staging_table.schema
        )
        checkpoint = warehouse.checkpoint("landed_records")
        await_all_terminated(
            landing_query,
            start_foreach_batch(
                staged_df, lambda batch_df, _: mart.refresh(batch_df), checkpoint, every
            ),
        )
    staging_table.sync()
    return mart


def live_warehouse_run(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    every: str | None = None,
) -> DataFrame:
    """Run the pipeline end to end: ingest JSON lines and refresh the fact table for the hours each batch affects."""
    lines_df = POST_LINES.stream(spark, data_dir)
    countries = Vocabulary.of_countries(spark, data_dir)
    return land_and_refresh_mart(
        lines_df, warehouse or Warehouse.fresh(spark), countries, every
    ).report()


def stream_warehouse_refresh(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    every: str | None = None,
    batches: int = 3,
) -> DataFrame:
    """Update both dimensions and the affected hours of the fact table after each micro-batch of staged records.

    Each staging file is read in place, once, so a run with no new data writes nothing. A multi-day backlog is
    processed in up to ``batches`` batches, in arrival order.
    """
    warehouse = warehouse or Warehouse.fresh(spark)
    mart = HourlyMart(warehouse, Vocabulary.of_countries(spark, data_dir))

    def process_batch(batch_df: DataFrame, _: int) -> None:
        for chunk_df in split_backlog(batch_df, "landed_at", batches):
            mart.refresh(chunk_df)

    await_all_terminated(
        start_foreach_batch(
            STAGED_POSTS.stream(spark, data_dir),
            process_batch,
            warehouse.checkpoint(HOURLY_FACT.name),
            every,
        )
    )
    return mart.report()
