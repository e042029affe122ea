"""Classic (legacy) load logic: append-only dimensions and an hourly fact that counts joined rows instead of posts.

Retained so that existing warehouses can keep loading and reproduce their figures. Results depend on how the input
was batched, and join fan-out weights each post by its author snapshots and country mentions. New warehouses should
use ``dimensions`` and ``facts``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    length,
    lit,
    sha2,
    unhex,
    when,
)

from postwharf.functions.clock import hour_partition_columns
from postwharf.functions.measures import coalesce_to_zero, profile_is_complete
from postwharf.functions.text import spaced_hash_count
from postwharf.operators.copies import replicate_rows
from postwharf.operators.dimensions import AUTHOR_HOUR, author_snapshots
from postwharf.operators.facts import (
    HOURLY_REPORT_COLUMNS,
    rank_countries,
    recency_sort_key,
)
from postwharf.operators.joins import lookup_join
from postwharf.operators.vocabulary import Vocabulary
from postwharf.schemas import HOUR_KEY, POST


def author_candidates(staged: DataFrame) -> DataFrame:
    """Return the distinct staged author snapshots."""
    return author_snapshots(staged).distinct()


def post_candidates(staged: DataFrame) -> DataFrame:
    """Return the distinct staged post versions with their hour partition columns."""
    return staged.select(*POST.names).distinct().select("*", *hour_partition_columns())


def authors_to_append(candidates: DataFrame, existing: DataFrame) -> DataFrame:
    """Return each ``author_candidates`` row once for a new author, otherwise once per existing incomplete row."""
    incomplete_counts = existing.groupBy("author_id").agg(
        count_if(~profile_is_complete()).alias("copies")
    )
    joined = lookup_join(candidates, incomplete_counts, ["author_id"])
    return replicate_rows(joined, coalesce("copies", lit(1)), "copy").drop(
        "copies", "copy"
    )


def posts_to_append(staged: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the ``post_candidates`` whose id is null or not in ``existing``."""
    existing_ids = existing.select("tweet_id", lit(True).alias("is_stored")).distinct()
    # Filter before deduplicating: staging retains the full history, so most rows are already loaded.
    return post_candidates(
        lookup_join(staged.select(*POST.names), existing_ids, ["tweet_id"]).filter(
            isnull("is_stored")
        )
    )


def token_mentions(posts: DataFrame, countries: Vocabulary) -> DataFrame:
    """Return one row per distinct hour, post id, text and country matched as a space-delimited token."""
    texts = posts.select(
        *HOUR_KEY, "tweet_id", unhex(sha2("text", 256)).alias("text_digest"), "text"
    )
    return countries.token_matches(texts).distinct()


def hourly_fact(posts: DataFrame, authors: DataFrame, mentions: DataFrame) -> DataFrame:
    """Aggregate the hourly fact over posts joined to snapshots by author and hour, and to mentions by post id.

    The full join is never materialized. Snapshots and mentions are pre-aggregated and each post is weighted by the
    product of their counts, so the cost stays linear even when thousands of duplicates match thousands of snapshots.
    Posts without a snapshot in their hour count only in the country ranking, and hours without a mention are omitted.

    ``mentions`` is the output of ``token_mentions`` for the posts, and is read twice.
    """
    mentions_per_post = (
        mentions.groupBy(*HOUR_KEY, "tweet_id", "text_digest")
        .agg(count("*").alias("named"))
        .groupBy("tweet_id")
        .agg(
            F.sum("named").alias("mentions"),
            F.sum(col("named") * col("named")).alias("named_over_mentions"),
        )
    )
    snapshot_counts = authors.groupBy(*AUTHOR_HOUR).agg(
        count("*").alias("snapshots"), count_if("verified").alias("verified_snapshots")
    )
    post_stats = posts.select(
        *AUTHOR_HOUR,
        "tweet_id",
        "created_at",
        length("text").alias("length"),
        spaced_hash_count("text").alias("signs"),
    )
    joined = lookup_join(
        lookup_join(post_stats, snapshot_counts, AUTHOR_HOUR, "inner"),
        mentions_per_post,
        ["tweet_id"],
    )

    rows_per_snapshot = coalesce("mentions", lit(1))
    fan_out = col("snapshots") * rows_per_snapshot
    measures = joined.groupBy(*HOUR_KEY).agg(
        count_distinct("tweet_id").alias("num_tweets"),
        F.sum(col("verified_snapshots") * rows_per_snapshot).alias("num_verified"),
        F.sum(col("length") * fan_out).alias("total_text_length"),
        F.max(when(isnotnull("tweet_id"), recency_sort_key()))["tweet_id"].alias(
            "most_recent_tweet_id"
        ),
        count_distinct("author_id").alias("num_authors"),
        F.sum(col("signs") * fan_out).alias("num_hashtags"),
        F.sum(col("snapshots") * coalesce_to_zero("named_over_mentions")).alias(
            "num_mentioned_country"
        ),
    )
    top_ranked = rank_countries(mentions).filter(col("country_rank") == 1)
    top_countries = top_ranked.select(
        *HOUR_KEY, col("country").alias("most_mentioned_country")
    )
    return measures.join(top_countries, list(HOUR_KEY)).select(*HOURLY_REPORT_COLUMNS)
