"""Sessionize events per key using an inactivity gap."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, unix_micros

from postwharf.functions.clock import MICROS_PER_SECOND, periods_since_epoch


def sessionize(
    events: DataFrame,
    key: Sequence[str],
    time_col: str,
    gap_seconds: int,
    sum_cols: Sequence[str],
) -> DataFrame:
    """Group each key's events at most ``gap_seconds`` apart into sessions with ``start``, ``end`` and column sums."""
    return merge_spans(
        preaggregate_spans(events, key, time_col, gap_seconds, sum_cols),
        key,
        gap_seconds,
        sum_cols,
    )


def preaggregate_spans(
    events: DataFrame,
    key: Sequence[str],
    time_col: str,
    gap_seconds: int,
    sum_cols: Sequence[str],
) -> DataFrame:
    """Aggregate events into one span per key and time bucket of ``gap_seconds``.

    Events in the same bucket always belong to the same session, so even a hot key has only one row per bucket to sort.
    """
    spans = events.groupBy(*key, periods_since_epoch(time_col, gap_seconds)).agg(
        F.min(time_col).alias("start"),
        F.max(time_col).alias("end"),
        *(F.sum(name).alias(name) for name in sum_cols)
    )
    return spans.select(*key, "start", "end", *sum_cols)


def merge_spans(
    spans: DataFrame, key: Sequence[str], gap_seconds: int, sum_cols: Sequence[str]
) -> DataFrame:
    """Merge each key's spans into sessions where they overlap or are at most ``gap_seconds`` apart."""
    key_window = Window.partitionBy(*key).orderBy("start")
    latest_end = F.max("end").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    idle_micros = unix_micros("start") - unix_micros(latest_end)
    with_session_id = spans.withColumn(
        "_opens", idle_micros > gap_seconds * MICROS_PER_SECOND
    ).withColumn("_session", count_if("_opens").over(key_window))
    sessions = with_session_id.groupBy(*key, "_session").agg(
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        *(F.sum(name).alias(name) for name in sum_cols)
    )
    return sessions.drop("_session")
