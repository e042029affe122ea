"""Split rows into batches by arrival time and deliver each batch to a stream exactly once."""

import math
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, timestamp_micros, unix_micros

from postwharf.functions.clock import DAY_SECONDS, MICROS_PER_SECOND
from postwharf.sources import files


def split_at_timestamp(
    df: DataFrame, arrival_col: str, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` on the non-null ``arrival_col`` into rows before ``cutoff`` and rows at or after it."""
    is_before_cutoff = col(arrival_col) < lit(cutoff)
    return df.filter(is_before_cutoff), df.filter(~is_before_cutoff)


def split_into_intervals(
    df: DataFrame, arrival_col: str, num_intervals: int, min_seconds: int = 0
) -> list[DataFrame]:
    """Split ``df`` into ``num_intervals`` batches covering equal time ranges of the non-null ``arrival_col``.

    If ``min_seconds`` is set, the count is capped at the number of intervals of that length needed to cover the data.
    """
    micros = unix_micros(arrival_col)
    min_micros, max_micros = df.agg(
        coalesce(F.min(micros), lit(0)), coalesce(F.max(micros), lit(0))
    ).first()
    span = max_micros + 1 - min_micros
    num_intervals = (
        min(num_intervals, math.ceil(span / MICROS_PER_SECOND / min_seconds))
        if min_seconds
        else num_intervals
    )
    bounds = [
        timestamp_micros(lit(min_micros + span * i // num_intervals))
        for i in range(num_intervals + 1)
    ]
    return [
        df.filter((col(arrival_col) >= start) & (col(arrival_col) < end))
        for start, end in zip(bounds, bounds[1:])
    ]


def split_backlog(df: DataFrame, arrival_col: str, max_batches: int) -> list[DataFrame]:
    """Split a backlog into at most ``max_batches`` batches, oldest first. Up to a day of data stays in one batch.

    A file stream only reads whole files, regardless of the time range they cover.
    """
    return split_into_intervals(df, arrival_col, max_batches, DAY_SECONDS)


def deliver_once(
    spark: SparkSession, inbox_dir: str, name: str, write_fn: Callable[[str], None]
) -> None:
    """Write a temporary folder with ``write_fn`` and atomically move it to ``inbox_dir/name``, unless that exists."""
    target_path = files.join(files.make_folder(spark, inbox_dir), name)
    if not files.exists(spark, target_path):
        temp_path = files.join(f"{inbox_dir}.drafts", name)
        write_fn(temp_path)
        files.rename(spark, temp_path, target_path)


def delivery_glob(inbox_dir: str) -> str:
    """Return the glob pattern matching all deliveries, for batch or streaming reads."""
    return files.join(inbox_dir, "*")
