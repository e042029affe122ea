"""Reports on post volume by time, language and source app."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    least,
    lit,
    sequence,
    when,
    xxhash64,
)

from postwharf.functions.clock import (
    HOUR_SECONDS,
    hour_start,
    periods_since_epoch,
    period_start,
)
from postwharf.functions.measures import engagement, coalesce_to_zero
from postwharf.operators.copies import replicate_rows
from postwharf.operators.dimensions import filter_usable_records
from postwharf.operators.ordered import with_neighbours, with_running_totals
from postwharf.operators.pages import get_latest_entries
from postwharf.operators.picking import top_per_key
from postwharf.operators.subtotals import compute_subtotals
from postwharf.reports.posts import read_posts
from postwharf.schemas import HOUR_KEY
from postwharf.sources.inputs import SEARCH_PAGES, STAGED_POSTS
from postwharf.sources.tables import Warehouse

__all__ = [
    "activity_rollup",
    "hourly_post_sample",
    "hourly_volume_series",
    "language_source_cube",
]


def activity_rollup(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Roll up posts, distinct authors and engagement by hour, day, month and year, with a grand total, for drill-down.

    ``grain`` identifies the rollup level, and finer-grained columns are null. Distinct author counts are exact at
    every grain, so unlike the other measures they are non-additive.
    """
    grains = {name: HOUR_KEY[: depth + 1] for depth, name in enumerate(HOUR_KEY)}
    return compute_subtotals(
        read_posts(spark, data_dir, warehouse), grains, engagement=engagement()
    )


def language_source_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts, authors and replies by language and source app, with subtotals for each and a grand total.

    ``grain`` names a row's grouping columns, which distinguishes a subtotal from a null language or app.
    """
    posts = get_latest_entries(
        SEARCH_PAGES.read(spark, data_dir),
        "lang",
        "source",
        "author_id",
        "in_reply_to_user_id",
    )
    grains = {"lang": ["lang"], "lang_source": ["lang", "source"], "source": ["source"]}
    return compute_subtotals(
        posts.select("entry.*"),
        grains,
        num_replies=isnotnull("in_reply_to_user_id").cast("int"),
    )


def hourly_volume_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gap-filled series of hourly post counts, with a 24-hour moving average and the day-over-day change.

    The series runs from the hour of the first post to that of the last. If duplicates of a post have different
    timestamps, the earliest is used.
    """
    hour = periods_since_epoch("created_at", HOUR_SECONDS)
    counts = (
        _read_earliest_post_times(spark, data_dir)
        .groupBy(hour.alias("busy_hour"))
        .agg(count("*").alias("posts"))
    )
    active_hours = with_running_totals(counts, [], ["busy_hour"], ["posts"]).withColumn(
        "series", lit(0)
    )
    # Forward-fill each active hour up to the next. An outlier date creates millions of rows, so they are distributed.
    gaps = with_neighbours(active_hours, ["series"], "busy_hour", col("busy_hour"))
    series = replicate_rows(
        gaps, coalesce(col("following") - col("busy_hour"), lit(1)), "offset"
    )
    series = series.select(
        (col("busy_hour") + col("offset") - 1).alias("hour_number"), "running_posts"
    )

    def sum_posts(condition: Column) -> Column:
        return F.sum(when(condition, col("posts")))

    lag = col("age")
    lagged_counts = active_hours.withColumn("age", explode(sequence(lit(0), lit(24))))
    rolling_counts = lagged_counts.groupBy(
        (col("busy_hour") + lag).alias("hour_number")
    ).agg(
        sum_posts(lag == 0).alias("now"),
        sum_posts(lag < 24).alias("last_day"),
        sum_posts(lag == 24).alias("day_before"),
    )
    position = (
        col("hour_number") - (active_hours.agg(F.min("busy_hour")).first()[0] or 0) + 1
    )
    return series.join(rolling_counts, "hour_number", "left").select(
        period_start(col("hour_number"), HOUR_SECONDS).alias("hour_start"),
        coalesce_to_zero("now").alias("num_tweets"),
        col("running_posts").alias("running_total"),
        (coalesce_to_zero("last_day") / least(position, lit(24))).alias(
            "moving_average"
        ),
        when(
            position > 24, coalesce_to_zero("now") - coalesce_to_zero("day_before")
        ).alias("day_change"),
    )


def hourly_post_sample(
    spark: SparkSession, data_dir: str, size: int = 20, seed: int = 0
) -> DataFrame:
    """Return a uniform sample of each hour's posts, so that an analyst can inspect the data behind a fact row.

    Posts are sampled by a hash of their id, so the sample is deterministic and not biased by duplicates.
    """
    posts = _read_earliest_post_times(spark, data_dir).select(
        hour_start("created_at").alias("hour_start"), "tweet_id"
    )
    sampled = top_per_key(
        posts,
        ["hour_start"],
        [xxhash64(lit(seed), "tweet_id"), "tweet_id"],
        size,
        "sample_no",
    )
    hourly_counts = posts.groupBy("hour_start").agg(count("*").alias("hour_tweets"))
    return sampled.join(hourly_counts, "hour_start").select(
        "hour_start", "sample_no", "tweet_id", "hour_tweets"
    )


def _read_earliest_post_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's earliest ``created_at`` across its duplicates, without reading the text column."""
    records = filter_usable_records(STAGED_POSTS.read(spark, data_dir))
    return records.groupBy("tweet_id").agg(F.min("created_at").alias("created_at"))
