"""Reports on country mentions by time, author and origin."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_distinct,
    desc,
    explode,
    greatest,
    isnotnull,
    lit,
    posexplode,
    size,
    sort_array,
    sqrt,
    try_divide,
    when,
)

from postwharf.functions.clock import (
    HOUR_SECONDS,
    periods_since_epoch,
    period_start,
    utc_date,
)
from postwharf.functions.measures import engagement, coalesce_to_zero
from postwharf.operators.facts import rank_countries
from postwharf.operators.pages import entry_place, get_latest_entries
from postwharf.operators.picking import top_per_key
from postwharf.operators.vocabulary import Vocabulary
from postwharf.reports.posts import read_posts
from postwharf.schemas import HOUR_KEY
from postwharf.sources.inputs import SEARCH_PAGES
from postwharf.sources.tables import Warehouse

__all__ = [
    "country_co_mentions",
    "country_mention_spikes",
    "daily_country_share",
    "hourly_country_ranks",
    "hourly_top_countries",
    "place_mention_flows",
    "post_country_mentions",
    "top_authors_per_country",
]


def post_country_mentions(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return the countries mentioned in each post, including multi-word names and names next to punctuation."""
    _, mentions = _read_posts_and_mentions(spark, data_dir, warehouse)
    num_countries = F.count("*").over(Window.partitionBy("tweet_id")).cast("int")
    return mentions.select(
        "tweet_id", "country", num_countries.alias("num_countries"), *HOUR_KEY
    )


def hourly_country_ranks(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rank countries within each hour by the number of posts that mention them; ties share a rank."""
    _, mentions = _read_posts_and_mentions(spark, data_dir, warehouse)
    return rank_countries(mentions)


def hourly_top_countries(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None, k: int = 1
) -> DataFrame:
    """Return the countries in each hour's top ``k`` ranks by mentions, including ties."""
    return hourly_country_ranks(spark, data_dir, warehouse).filter(
        col("country_rank") <= k
    )


def country_mention_spikes(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    baseline_hours: int = 24,
) -> DataFrame:
    """Compute the z-score of each country's hourly mentions against a trailing baseline, to detect breaking news.

    The standard deviation is floored at 1 so that a single post does not cause a spike for a rarely mentioned
    country. Scoring starts once a full baseline window has elapsed.
    """
    posts, mentions = _read_posts_and_mentions(spark, data_dir, warehouse)
    hour = periods_since_epoch("created_at", HOUR_SECONDS)
    counts = mentions.groupBy("country", hour.alias("hour_number")).agg(
        F.count("*").alias("num_tweets")
    )

    # Hours without a mention add nothing to either sum, so they need no rows. Decimals keep the variance exact.
    baseline_window = (
        Window.partitionBy("country")
        .orderBy("hour_number")
        .rangeBetween(-baseline_hours, -1)
    )
    count = col("num_tweets").cast("decimal(14, 0)")
    baseline_sum = coalesce_to_zero(F.sum("num_tweets").over(baseline_window)).cast(
        "decimal(18, 0)"
    )
    sum_of_squares = coalesce(F.sum(count * count).over(baseline_window), lit(0))
    mean = baseline_sum.cast("double") / baseline_hours
    stddev = (
        sqrt(sum_of_squares * baseline_hours - baseline_sum * baseline_sum)
        / baseline_hours
    )

    with_baseline = counts.withColumns(
        {"baseline_mean": mean, "baseline_deviation": stddev}
    )
    excess = col("num_tweets") - col("baseline_mean")
    return with_baseline.filter(
        col("hour_number") >= posts.agg(F.min(hour)).scalar() + baseline_hours
    ).select(
        "country",
        period_start(col("hour_number"), HOUR_SECONDS).alias("hour_start"),
        "num_tweets",
        "baseline_mean",
        "baseline_deviation",
        (excess / greatest("baseline_deviation", lit(1.0))).alias("spike_score"),
    )


def daily_country_share(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Compute each country's daily share of posts and engagement; a post counts fully for every country it mentions."""
    posts, mentions = _read_posts_and_mentions(spark, data_dir, warehouse)
    day = utc_date("created_at").alias("post_date")
    daily_totals = posts.groupBy(day).agg(
        F.count("*").alias("all_tweets"), F.sum(engagement()).alias("all_engagement")
    )
    country_totals = mentions.groupBy(day, "country").agg(
        F.count("*").alias("num_tweets"), F.sum(engagement()).alias("engagement")
    )
    return country_totals.join(daily_totals, "post_date", "left").select(
        *country_totals.columns,
        (col("num_tweets") / col("all_tweets")).alias("post_share"),
        try_divide("engagement", "all_engagement").alias("engagement_share"),
    )


def country_co_mentions(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Compute the co-occurrence count and lift for each pair of countries mentioned in the same post.

    Posts are pre-aggregated by country set, so only distinct sets are exploded into pairs. Set size is bounded by
    the vocabulary size.
    """
    posts, mentions = _read_posts_and_mentions(spark, data_dir, warehouse)
    country_sets = (
        mentions.groupBy("tweet_id")
        .agg(sort_array(collect_list("country")).alias("countries"))
        .groupBy("countries")
        .agg(F.count("*").alias("posts"))
    )
    exploded = country_sets.select(
        "*", posexplode("countries").alias("index", "country_a")
    )
    country_counts = exploded.groupBy("country_a").agg(F.sum("posts").alias("tweets_a"))
    pair_counts = (
        exploded.withColumn(
            "country_b",
            explode(F.slice("countries", col("index") + 2, size("countries"))),
        )
        .groupBy("country_a", "country_b")
        .agg(F.sum("posts").alias("num_tweets"))
    )
    total_posts = posts.agg(F.count("created_at")).scalar()
    lift = (
        col("num_tweets").cast("double")
        * total_posts
        / (col("tweets_a").cast("double") * col("tweets_b"))
    )
    joined = pair_counts.join(country_counts, "country_a").join(
        country_counts.toDF("country_b", "tweets_b"), "country_b"
    )
    return joined.select(
        "country_a",
        "country_b",
        "num_tweets",
        "tweets_a",
        "tweets_b",
        lift.alias("lift"),
    )


def top_authors_per_country(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None, k: int = 10
) -> DataFrame:
    """Return the top ``k`` authors per country by total engagement on their posts that mention it."""
    _, mentions = _read_posts_and_mentions(spark, data_dir, warehouse)
    author_totals = (
        mentions.filter(isnotnull("author_id"))
        .groupBy("country", "author_id")
        .agg(F.count("*").alias("num_tweets"), F.sum(engagement()).alias("engagement"))
    )
    top_authors = top_per_key(
        author_totals, ["country"], [desc("engagement"), "author_id"], k, "author_rank"
    )
    return top_authors.select(
        "country", "author_rank", "author_id", "num_tweets", "engagement"
    )


def place_mention_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count country mentions by origin country, based on each post's geotag.

    ``origin_share`` is the share of all posts from that origin that mention the country.
    """
    origin = entry_place()["country_code"]
    # A post's latest record may have no geotag, so deduplication must include untagged records, but not their text.
    posts = get_latest_entries(
        SEARCH_PAGES.read(spark, data_dir),
        "author_id",
        "text",
        "geo",
        origin_code=origin,
        author_id=col("entry.author_id"),
        text=when(origin.isNotNull(), col("entry.text")),
    ).dropna(subset="origin_code")
    origin_totals = posts.groupBy("origin_code").agg(
        F.count("*").alias("origin_tweets")
    )
    flows = (
        Vocabulary.of_countries(spark, data_dir)
        .phrase_matches(posts)
        .groupBy("origin_code", "country")
        .agg(
            F.count("*").alias("num_tweets"),
            count_distinct("author_id").alias("num_authors"),
        )
    )
    share = col("num_tweets") / col("origin_tweets")
    return flows.join(origin_totals, "origin_code").select(
        *flows.columns, share.alias("origin_share")
    )


def _read_posts_and_mentions(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None
) -> tuple[DataFrame, DataFrame]:
    """Return posts and mentions (one row per post and country). A plan that uses both shuffles the posts once."""
    posts = read_posts(spark, data_dir, warehouse)
    return posts, Vocabulary.of_countries(spark, data_dir).phrase_matches(posts)
