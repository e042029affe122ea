"""Approximate reports computed from bounded-size sketches."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    spark_partition_id,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
    xxhash64,
)

from postwharf.functions.clock import day_start, hour_start, utc_date
from postwharf.functions.measures import engagement, coalesce_to_zero, total
from postwharf.functions.text import hashtags
from postwharf.operators.vocabulary import Vocabulary
from postwharf.reports.posts import read_posts
from postwharf.schemas import BINARY, LONG, TIMESTAMP, struct
from postwharf.session import get_shuffle_partitions
from postwharf.sources.inputs import STAGED_POSTS
from postwharf.sources.scratch import materialize
from postwharf.sources.tables import TableSpec, Warehouse

__all__ = [
    "approx_author_rollup",
    "approx_country_audience_overlap",
    "approx_engagement_quantiles",
    "approx_heavy_hashtags",
]

AUTHOR_SKETCHES = TableSpec(
    "hourly_author_sketches",
    struct(hour_start=TIMESTAMP, num_rows=LONG, authors=BINARY),
)

PERCENTILES = (25, 50, 75, 90, 99)

# Standard errors: 0.8 percent for the HyperLogLog sketches, 0.6 percent for the theta sketches.
_HLL_LOG_SIZE = 14
_THETA_LOG_SIZE = 15
# Error bounds: 0.01 percent of the post count for ranks, 0.03 percent of all uses for hashtag counts.
_QUANTILE_ACCURACY = 10_000
_MAX_TRACKED_HASHTAGS = 10_000
# Each task builds partial sketches. These are first merged in this many groups, so no single task merges them all.
_NUM_MERGE_GROUPS = 128


def approx_author_rollup(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store hourly HyperLogLog sketches and use them to estimate distinct authors per hour, per day and overall."""
    sketch_table = (warehouse or Warehouse.fresh(spark)).table(AUTHOR_SKETCHES)
    records = STAGED_POSTS.read(spark, data_dir).dropna(
        subset=["author_id", "created_at"]
    )
    merge_aggs = total("num_rows").alias("num_rows"), hll_union_agg("authors").alias(
        "authors"
    )
    sketch_table.replace(
        _with_merge_group(records)
        .groupBy(hour_start("created_at").alias("hour_start"), "merge_group")
        .agg(
            count("*").alias("num_rows"),
            hll_sketch_agg(_hash_author_id(), _HLL_LOG_SIZE).alias("authors"),
        )
        .groupBy("hour_start")
        .agg(*merge_aggs)
    )

    sketches = sketch_table.read().withColumnRenamed("hour_start", "period_start")
    hourly = sketches.withColumn("grain", lit("hour"))
    daily = sketches.groupBy(day_start("period_start").alias("period_start")).agg(
        *merge_aggs, lit("day").alias("grain")
    )
    overall = daily.agg(*merge_aggs, lit("total").alias("grain"))
    periods = hourly.unionByName(daily).unionByName(overall, allowMissingColumns=True)
    estimate = coalesce_to_zero(hll_sketch_estimate("authors"))
    return periods.select(
        "grain", "period_start", "num_rows", estimate.alias("approx_authors")
    )


def approx_engagement_quantiles(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Estimate daily engagement percentiles, to distinguish typical posts from viral ones."""
    quantiles = percentile_approx(
        engagement(), [percent / 100 for percent in PERCENTILES], _QUANTILE_ACCURACY
    )
    daily = (
        read_posts(spark, data_dir, warehouse)
        .groupBy(utc_date("created_at").alias("post_date"))
        .agg(count("*").alias("num_tweets"), quantiles.alias("approx_engagement"))
        .withColumn("percent", lit(list(PERCENTILES)))
    )
    exploded = daily.select(
        "post_date", "num_tweets", inline(arrays_zip("percent", "approx_engagement"))
    )
    return exploded.select("post_date", "percent", "num_tweets", "approx_engagement")


def approx_heavy_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter hashtags (at least 0.5 percent of all uses in the raw feed) without counting the long tail.

    The threshold is 0.45 percent, so sketch error cannot exclude a heavy hitter or include a hashtag below 0.4 percent.
    """
    min_share = 0.0045
    max_heavy_hitters = int(1 / min_share) + 1
    hashtag_uses = STAGED_POSTS.read(spark, data_dir).select(
        explode(hashtags("text")).alias("hashtag")
    )
    sketch = expr(f"approx_top_k_accumulate(hashtag, {_MAX_TRACKED_HASHTAGS})")
    top_hashtags = expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {_MAX_TRACKED_HASHTAGS}), {max_heavy_hitters})"
    )
    return (
        _with_merge_group(hashtag_uses)
        .groupBy("merge_group")
        .agg(sketch.alias("sketch"), count("*").alias("uses"))
        # Group by a constant so that a feed without hashtags yields no rows instead of an empty sketch.
        .groupBy(lit("all"))
        .agg(top_hashtags.alias("leaders"), F.sum("uses").alias("total_uses"))
        .select(inline("leaders").alias("hashtag", "approx_uses"), "total_uses")
        .filter(col("approx_uses") >= min_share * col("total_uses"))
    )


def approx_country_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each country pair, estimate how many authors mention either country and how many mention both.

    Each country's authors are aggregated into one theta sketch. Only sketches are paired, never posts or authors.
    """
    records = STAGED_POSTS.read(spark, data_dir).select("author_id", "text").dropna()
    country_sketches = materialize(
        _with_merge_group(
            Vocabulary.of_countries(spark, data_dir).phrase_matches(records)
        )
        .groupBy("country", "merge_group")
        .agg(theta_sketch_agg(_hash_author_id(), _THETA_LOG_SIZE).alias("authors"))
        .groupBy("country")
        .agg(theta_union_agg("authors", _THETA_LOG_SIZE).alias("authors"))
    )
    following_countries = collect_list("country").over(
        Window.orderBy("country").rowsBetween(1, Window.unboundedFollowing)
    )
    pairs = (
        country_sketches.select(
            col("country").alias("country_a"), following_countries.alias("later")
        )
        .select("country_a", explode("later").alias("country_b"))
        .repartition(get_shuffle_partitions(spark), "country_a", "country_b")
        .join(country_sketches.toDF("country_a", "authors_a"), "country_a")
        .join(country_sketches.toDF("country_b", "authors_b"), "country_b")
    )
    union_size = theta_sketch_estimate(
        theta_union("authors_a", "authors_b", _THETA_LOG_SIZE)
    )
    intersection_size = theta_sketch_estimate(
        theta_intersection("authors_a", "authors_b")
    )
    estimates = {
        "approx_either": union_size,
        "approx_both": least(intersection_size, union_size),
    }
    return pairs.withColumns(estimates).select("country_a", "country_b", *estimates)


def _hash_author_id() -> Column:
    """Hash the author id, because sketches skip empty strings."""
    return xxhash64("author_id")


def _with_merge_group(df: DataFrame) -> DataFrame:
    return df.withColumn("merge_group", spark_partition_id() % _NUM_MERGE_GROUPS)
