"""Reports on the hashtags, handles and tokens used in posts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    get,
    lower,
    posexplode,
    sort_array,
)

from postwharf.functions.clock import (
    HOUR_SECONDS,
    periods_since_epoch,
    period_start,
    utc_date,
)
from postwharf.functions.measures import coalesce_to_zero
from postwharf.functions.text import handles, hashtags, tokens
from postwharf.operators.cooccurrence import find_most_similar_items
from postwharf.operators.dimensions import current_posts
from postwharf.operators.picking import greatest_per_key, top_per_key
from postwharf.reports.posts import read_posts
from postwharf.sources.inputs import STAGED_POSTS
from postwharf.sources.tables import Warehouse

__all__ = [
    "daily_top_tokens",
    "mentioned_handles",
    "post_hashtags",
    "related_hashtags",
    "trending_hashtags",
]


def post_hashtags(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """List each post's hashtags in order of appearance, lowercased and without the leading ``#``."""
    posts = read_posts(spark, data_dir, warehouse)
    tags = posts.select(
        "tweet_id", posexplode(hashtags("text")).alias("index", "hashtag")
    )
    return tags.select("tweet_id", (col("index") + 1).alias("tag_no"), "hashtag")


def trending_hashtags(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None, k: int = 10
) -> DataFrame:
    """List the top ``k`` hashtags per hour by increase in post count over the previous hour."""
    hourly_tags = read_posts(spark, data_dir, warehouse).select(
        periods_since_epoch("created_at", HOUR_SECONDS).alias("hour_number"),
        explode(array_distinct(hashtags("text"))).alias("hashtag"),
    )
    previous_hour_window = (
        Window.partitionBy("hashtag").orderBy("hour_number").rangeBetween(-1, -1)
    )
    counts = (
        hourly_tags.groupBy("hashtag", "hour_number")
        .agg(count("*").alias("num_tweets"))
        .withColumn(
            "previous_tweets",
            coalesce_to_zero(F.sum("num_tweets").over(previous_hour_window)),
        )
        .withColumn("hour_start", period_start(col("hour_number"), HOUR_SECONDS))
    )
    increase = col("num_tweets") - col("previous_tweets")
    trending = top_per_key(
        counts.filter(increase > 0),
        ["hour_start"],
        [increase.desc(), "hashtag"],
        k,
        "trend_rank",
    )
    return trending.select(
        "hour_start", "trend_rank", "hashtag", "num_tweets", "previous_tweets"
    )


def related_hashtags(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None, k: int = 5
) -> DataFrame:
    """List each hashtag's top ``k`` co-occurring hashtags by Jaccard similarity, for query expansion."""
    baskets = read_posts(spark, data_dir, warehouse).select(
        hashtags("text").alias("items")
    )
    similar_tags = find_most_similar_items(baskets, k)
    return similar_tags.toDF(
        "hashtag", "related_rank", "related_hashtag", "shared_tweets", "similarity"
    )


def daily_top_tokens(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None, k: int = 100
) -> DataFrame:
    """List the top ``k`` tokens per day by post count, for word clouds and keyword discovery.

    Tokens are space-delimited and lowercased. Punctuation and stop words are not removed.
    """
    posts = read_posts(spark, data_dir, warehouse)
    tokenized = posts.select(
        utc_date("created_at").alias("post_date"),
        sort_array(tokens("text")).alias("tokens"),
    )
    # Sorting makes a post's duplicate tokens adjacent, so posts can be counted without shuffling their IDs.
    is_first_occurrence = ~col("token").eqNullSafe(get("tokens", col("index") - 1))
    counts = (
        tokenized.select("*", posexplode("tokens").alias("index", "token"))
        .groupBy("post_date", "token")
        .agg(
            count_if(is_first_occurrence).alias("num_tweets"),
            count("*").alias("occurrences"),
        )
    )
    top_tokens = top_per_key(
        counts, ["post_date"], [desc("num_tweets"), "token"], k, "token_rank"
    )
    return top_tokens.select(
        "post_date", "token_rank", "token", "num_tweets", "occurrences"
    )


def mentioned_handles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the posts and authors that mention each @handle, and look up the handle's most recent owner."""
    staged = STAGED_POSTS.read(spark, data_dir)
    mention_counts = (
        current_posts(staged)
        .select("author_id", explode(array_distinct(handles("text"))).alias("handle"))
        .groupBy("handle")
        .agg(
            count("*").alias("num_tweets"),
            count_distinct("author_id").alias("num_authors"),
        )
    )
    handle_history = staged.select(
        lower("author_username").alias("handle"),
        "landed_at",
        col("author_id").alias("owner_id"),
    )
    latest_owners = greatest_per_key(
        handle_history.dropna(), ["handle"], ["landed_at", "owner_id"]
    )
    return mention_counts.join(latest_owners.drop("landed_at"), "handle", "left")
