"""Fact tables built from the post dimension (one row per post) and the author dimension (one per author and hour)."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    isnotnull,
    isnull,
    length,
    rank,
    struct,
    when,
)

from postwharf.functions.measures import engagement, reaction_totals, total
from postwharf.functions.text import hashtag_count
from postwharf.operators.dimensions import AUTHOR_HOUR
from postwharf.operators.joins import lookup_join
from postwharf.operators.vocabulary import Vocabulary
from postwharf.schemas import HOUR_KEY, HOURLY_FACT, POST_AUTHOR_FACT, REACTIONS

HOURLY_REPORT_COLUMNS = (*HOUR_KEY, *HOURLY_FACT.names)


def recency_sort_key() -> Column:
    """Return a sort key that orders posts by timestamp, then numerically by id (a variable-length digit string)."""
    return struct("created_at", length("tweet_id").alias("id_length"), "tweet_id")


def rank_countries(mentions: DataFrame) -> DataFrame:
    """Count mention rows per hour and country as ``num_tweets``, and rank each hour's countries; ties share a rank."""
    counts = mentions.groupBy(*HOUR_KEY, "country").agg(count("*").alias("num_tweets"))
    return counts.withColumn(
        "country_rank",
        rank().over(Window.partitionBy(*HOUR_KEY).orderBy(desc("num_tweets"))),
    )


def hourly_fact(
    posts: DataFrame, authors: DataFrame, countries: Vocabulary
) -> DataFrame:
    """Build the hourly fact table: one row per non-empty hour and most mentioned country, counting each post once.

    Tied countries repeat their hour's measures, so measures must not be summed over rows. An hour without
    mentions has one row with a null country.

    The text is scanned once. Each post produces a null-country row that holds its measures, plus a null-author row
    for each country it mentions. Both row types go through the same aggregations.
    """
    post_metrics = posts.select(
        *AUTHOR_HOUR,
        "created_at",
        "tweet_id",
        "text",
        length("text").alias("text_length"),
        hashtag_count("text").alias("num_hashtags"),
    )
    is_post = isnull("country")
    posts_and_mentions = countries.phrase_matches(post_metrics, with_blank=True)
    activity = posts_and_mentions.groupBy(
        when(is_post, col("author_id")).alias("author_id"), *HOUR_KEY, "country"
    ).agg(
        count("*").alias("num_tweets"),
        total("num_hashtags").alias("num_hashtags"),
        total("text_length").alias("total_text_length"),
        F.max(when(is_post, recency_sort_key())).alias("latest"),
    )
    measures = {
        name: total(name)
        for name in ("num_tweets", "num_verified", "num_hashtags", "total_text_length")
    }
    measures |= {
        "most_recent_tweet_id": F.max("latest")["tweet_id"],
        "num_authors": count("author_id"),
    }
    per_country = _with_verified(activity, authors).groupBy(*HOUR_KEY, "country")
    per_country = per_country.agg(
        *(measure.alias(name) for name, measure in measures.items())
    )

    hour_window = Window.partitionBy(*HOUR_KEY)
    mention_count = when(is_post, 0).otherwise(col("num_tweets"))
    fact = per_country.select(
        *HOUR_KEY,
        *(
            F.max(when(is_post, col(name))).over(hour_window).alias(name)
            for name in measures
        ),
        F.sum(mention_count).over(hour_window).alias("num_mentioned_country"),
        col("country").alias("most_mentioned_country"),
        (mention_count == F.max(mention_count).over(hour_window)).alias("leads"),
    )
    return fact.filter("leads").select(*HOURLY_REPORT_COLUMNS)


def user_activity(posts: DataFrame) -> DataFrame:
    """Aggregate post count, active hours, first and last post time, and reaction totals per author."""
    return (
        posts.filter(isnotnull("author_id"))
        .groupBy("author_id")
        .agg(
            count("*").alias("num_tweets"),
            count_distinct(*HOUR_KEY).alias("active_hours"),
            F.min("created_at").alias("first_post_at"),
            F.max("created_at").alias("last_post_at"),
            *reaction_totals(),
        )
    )


def posts_with_authors(posts: DataFrame, authors: DataFrame) -> DataFrame:
    """Enrich each post with its engagement and its author's profile for that hour."""
    joined = lookup_join(
        posts.withColumn("engagement", engagement()), authors, AUTHOR_HOUR
    )
    return joined.select(*POST_AUTHOR_FACT.names, *HOUR_KEY)


def compute_totals(posts: DataFrame, authors: DataFrame) -> DataFrame:
    """Compute the overall summary metrics as a single row."""
    sums = {
        name: total(name).alias(name)
        for name in ("num_tweets", "num_verified", "num_hashtags", *REACTIONS.names)
    }
    activity = posts.groupBy(*AUTHOR_HOUR).agg(
        count("*").alias("num_tweets"),
        total(hashtag_count("text")).alias("num_hashtags"),
        *reaction_totals(),
    )
    num_authors = count_distinct("author_id").alias("num_authors")
    return _with_verified(activity, authors).agg(
        sums.pop("num_tweets"), num_authors, *sums.values()
    )


def _with_verified(activity: DataFrame, authors: DataFrame) -> DataFrame:
    """Add ``num_verified``. Posts are pre-aggregated per author and hour, so prolific authors do not skew the join."""
    verified_authors = authors.filter("verified").select(*AUTHOR_HOUR, "verified")
    joined = activity.join(verified_authors, list(AUTHOR_HOUR), "left")
    return joined.withColumn("num_verified", when(col("verified"), col("num_tweets")))
