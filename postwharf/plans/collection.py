"""Produce the JSON lines that the landing stream reads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    explode_outer,
    from_json,
    isnull,
    json_tuple,
    struct,
    when,
)

from postwharf.functions.wire import to_json_line, record_to_json_line
from postwharf.operators.pages import parse_responses, to_post_records
from postwharf.schemas import RAW_RESPONSE, WIRE_RECORD
from postwharf.sources import files
from postwharf.sources.inputs import API_RESPONSES, STAGED_POSTS
from postwharf.sources.tables import Warehouse

__all__ = ["collect_post_records", "export_post_lines"]

RECORDS = "records"
REJECTED = "rejected"


def write_lines(responses: DataFrame, folder: str) -> None:
    """Overwrite ``folder`` with one JSON line per post in ``kind=records`` and per bad response in ``kind=rejected``.

    Both partitions are written in a single pass over the response bodies.
    """
    is_rejected = col("outcome").isin("failed", "unreadable")
    parsed = parse_responses(responses).withColumn(
        "rejection",
        when(is_rejected, to_json_line(struct(*RAW_RESPONSE.names, "outcome"))),
    )
    entries = parsed.select("rejection", "users", explode_outer("data").alias("entry"))
    lines = to_post_records(
        entries.dropna("all", subset=["rejection", "entry"]), keep=["rejection"]
    ).select(
        coalesce("rejection", record_to_json_line()).alias("value"),
        when(isnull("rejection"), RECORDS).otherwise(REJECTED).alias("kind"),
    )
    lines.write.partitionBy("kind").mode("overwrite").option(
        "partitionOverwriteMode", "static"
    ).text(folder)


def collect_post_records(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Flatten raw search responses into post records and publish them as JSON lines.

    Each record is enriched with the author profile from the same response. Failed and unparseable responses are
    quarantined with their id so that they can be retried. Each run overwrites the previous output; to append
    incrementally, use ``response_feed_run``.
    """
    folder = (warehouse or Warehouse.fresh(spark)).folder("collected_lines")
    write_lines(API_RESPONSES.read(spark, data_dir), folder)
    lines = spark.read.text(
        files.make_folder(spark, files.join(folder, f"kind={RECORDS}"))
    )
    return lines.select(from_json("value", WIRE_RECORD).alias("record")).select(
        "record.*"
    )


def export_post_lines(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write every staged record as a JSON line, ready to be replayed into another landing stream."""
    folder = (warehouse or Warehouse.fresh(spark)).folder("exported_lines")
    staged = STAGED_POSTS.read(spark, data_dir)
    staged.select(record_to_json_line().alias("value")).write.mode("overwrite").text(
        folder
    )
    exported = spark.read.text(folder)
    fields = json_tuple("value", "tweet_id", "created_at")
    return exported.select(fields, "value").toDF("tweet_id", "wire_time", "line")
