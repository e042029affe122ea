"""Reports on post engagement: likes, replies and quotes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    get,
    isnotnull,
    lag,
    length,
    lit,
    max_by,
    min_by,
    size,
    transform,
    unix_micros,
    when,
)

from postwharf.functions.clock import HOUR_SECONDS, MICROS_PER_SECOND, utc_date
from postwharf.functions.measures import engagement, total
from postwharf.operators.ordered import (
    BUCKET_COLUMN,
    bucket_by_time,
    ranked_values,
    value_at,
)
from postwharf.operators.pages import (
    entry_media_keys,
    find_first_by_field,
    get_latest_entries,
)
from postwharf.operators.picking import greatest_per_key, top_per_key
from postwharf.reports.posts import read_posts
from postwharf.schemas import COUNTERS
from postwharf.sources.inputs import SEARCH_PAGES, STAGED_POSTS
from postwharf.sources.tables import Warehouse

__all__ = [
    "daily_top_posts",
    "engagement_by_audience",
    "media_engagement",
    "post_counter_growth",
]


def daily_top_posts(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None, k: int = 20
) -> DataFrame:
    """Return each day's top ``k`` posts by engagement."""
    posts = read_posts(spark, data_dir, warehouse)
    scored = posts.withColumns(
        {"post_date": utc_date("created_at"), "engagement": engagement()}
    )
    top_posts = top_per_key(
        scored, ["post_date"], [desc("engagement"), "tweet_id"], k, "post_rank"
    )
    return top_posts.select(
        "post_date", "post_rank", "tweet_id", "author_id", "text", "engagement"
    )


def engagement_by_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and exact median engagement by verified status and follower band.

    ``follower_band`` is the follower count rounded down to a power of ten, or 0. ``silent_tweets`` counts posts
    with zero engagement. The median is included because a few viral posts dominate the mean.
    """
    records = STAGED_POSTS.read(spark, data_dir).filter(isnotnull("tweet_id"))
    posts = greatest_per_key(
        records, ["tweet_id"], [*COUNTERS.names, "author_followers_count", "verified"]
    )
    followers = col("author_followers_count")
    band = (
        when(followers < 1, 0)
        .otherwise(F.pow(10, length(followers.cast("string")) - 1))
        .cast("long")
    )
    scored = posts.select(
        "verified", band.alias("follower_band"), engagement().alias("engagement")
    )

    group_cols = ["verified", "follower_band"]
    lower_median = value_at("engagement", expr("(total_rows + 1) div 2"))
    upper_median = value_at("engagement", expr("total_rows div 2 + 1"))
    return (
        ranked_values(scored, group_cols, "engagement")
        .groupBy(*group_cols)
        .agg(
            total("rows").alias("num_tweets"),
            (
                F.sum(col("engagement").cast("double") * col("rows")) / F.sum("rows")
            ).alias("mean_engagement"),
            ((lower_median + upper_median) / 2).alias("median_engagement"),
            total(when(col("engagement") == 0, col("rows"))).alias("silent_tweets"),
        )
    )


def media_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare post engagement by attachment type: a single media type, mixed or none."""

    def get_media_type(media_key: Column) -> Column:
        return coalesce(
            find_first_by_field("media", "media_key", media_key)["type"], lit("unknown")
        )

    projections = {
        "types": transform(entry_media_keys(), get_media_type),
        "counters": col("entry.public_metrics"),
    }
    latest = get_latest_entries(
        SEARCH_PAGES.read(spark, data_dir),
        "attachments",
        "public_metrics",
        **projections
    )
    posts = latest.select("types", "counters.*")
    first_type = coalesce(get("types", 0), lit("none"))
    media_kind = when(size(array_distinct("types")) > 1, "mixed").otherwise(first_type)
    return posts.groupBy(media_kind.alias("media_kind")).agg(
        count("*").alias("num_tweets"),
        total(array_size("types")).alias("num_attachments"),
        avg(engagement()).alias("mean_engagement"),
    )


def post_counter_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each post's engagement growth rate and the number of decreases between consecutive observations.

    An observation is the maximum engagement among a post's records with the same ``landed_at``. Posts with only
    one observation are excluded.
    """
    observations = (
        STAGED_POSTS.read(spark, data_dir)
        .filter(isnotnull("tweet_id"))
        .groupBy("tweet_id", "landed_at")
        .agg(F.max(engagement()).alias("engagement"))
    )
    spans = bucket_by_time(observations, "landed_at").withColumns(
        {
            **dict.fromkeys(("first_at", "last_at"), unix_micros("landed_at")),
            **dict.fromkeys(("first_engagement", "last_engagement"), col("engagement")),
            "sightings": lit(1),
            "drops": lit(0),
        }
    )
    # Merge within each time bucket first, so a post with many observations is not sorted in a single task.
    posts = _merge_consecutive_spans(
        _merge_consecutive_spans(spans, ["tweet_id", BUCKET_COLUMN]), ["tweet_id"]
    ).filter(col("sightings") > 1)
    elapsed_hours = (col("last_at") - col("first_at")) / (
        HOUR_SECONDS * MICROS_PER_SECOND
    )
    growth = (col("last_engagement") - col("first_engagement")) / elapsed_hours
    return posts.select(
        "tweet_id",
        "sightings",
        "first_engagement",
        "last_engagement",
        growth.alias("growth_per_hour"),
        "drops",
    )


def _merge_consecutive_spans(spans: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Merge each key's consecutive observation spans into one, also counting engagement decreases between spans."""
    previous_engagement = lag("last_engagement").over(
        Window.partitionBy(*key_cols).orderBy("first_at")
    )
    return (
        spans.withColumn("fell", col("first_engagement") < previous_engagement)
        .groupBy(*key_cols)
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            min_by("first_engagement", "first_at").alias("first_engagement"),
            max_by("last_engagement", "last_at").alias("last_engagement"),
            F.sum("sightings").alias("sightings"),
            (F.sum("drops") + count_if("fell")).alias("drops"),
        )
    )
