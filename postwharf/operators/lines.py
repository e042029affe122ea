"""Parse JSON lines into typed post records. The transformations are stateless, so they work in batch and streaming."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, when
from pyspark.sql.types import StructType

from postwharf.functions.clock import hour_partition_columns, parse_wire_time
from postwharf.functions.wire import parse_json_object
from postwharf.schemas import WIRE_RECORD

LANDED = "landed"


def parse_lines(lines: DataFrame, *fields: str) -> DataFrame:
    """Parse the ``value`` column, adding the twelve record fields, the hour partition columns and an ``outcome``.

    The outcome is the first of ``not_json``, ``no_id`` and ``no_time`` that applies, otherwise ``landed``. No lines
    are dropped: one that is not a JSON object gets null fields. If ``fields`` are given, only those fields, the id
    and the timestamp are parsed.
    """
    selected_fields = {"tweet_id", "created_at", *(fields or WIRE_RECORD.names)}
    schema = StructType(
        [field for field in WIRE_RECORD if field.name in selected_fields]
    )
    parsed = lines.withColumn(
        "_record", parse_json_object(col("value"), schema)
    ).select("*", "_record.*")
    with_timestamp = parsed.withColumn("created_at", parse_wire_time(col("created_at")))
    outcome = (
        when(isnull("_record"), "not_json")
        .when(isnull("tweet_id"), "no_id")
        .when(isnull("created_at"), "no_time")
        .otherwise(LANDED)
    )
    return with_timestamp.select(
        "*", *hour_partition_columns(), outcome.alias("outcome")
    ).drop("_record")


def parse_valid_records(lines: DataFrame, *fields: str) -> DataFrame:
    """Parse ``lines`` and keep the records that have a post id and a valid timestamp."""
    return parse_lines(lines, *fields).filter(col("outcome") == LANDED)
