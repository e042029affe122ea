"""Reports that audit the classic rules on a stored warehouse, to assess a migration to the exact rules."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    count,
    count_if,
    lit,
    size,
    when,
)

from postwharf.functions.measures import total
from postwharf.functions.text import hashtag_count, spaced_hash_count
from postwharf.operators import classic, facts
from postwharf.operators.dimensions import AUTHOR_HOUR, best_snapshots, current_posts
from postwharf.operators.vocabulary import Vocabulary
from postwharf.schemas import HOUR_KEY, HOURLY_FACT, LONG
from postwharf.sources.inputs import STORED_AUTHORS, STORED_POSTS
from postwharf.sources.scratch import materialize

__all__ = [
    "classic_fact_drift",
    "country_match_comparison",
    "hashtag_count_comparison",
    "post_author_join_audit",
    "post_token_mentions",
]

_MEASURES = [field.name for field in HOURLY_FACT if field.dataType == LONG]


def classic_fact_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hour and measure where the classic and exact fact tables differ for the same stored dimensions.

    An hour missing from either table is treated as 0 on that side.
    """
    posts = STORED_POSTS.read(spark, data_dir)
    authors = STORED_AUTHORS.read(spark, data_dir)
    countries = Vocabulary.of_countries(spark, data_dir)

    def unpivot_measures(fact: DataFrame, value_col: str) -> DataFrame:
        return (
            fact.select(*HOUR_KEY, *_MEASURES)
            .distinct()
            .unpivot(list(HOUR_KEY), _MEASURES, "measure", value_col)
        )

    mentions = materialize(classic.token_mentions(posts, countries))
    classic_values = unpivot_measures(
        classic.hourly_fact(posts, authors, mentions), "classic_value"
    )
    exact_values = unpivot_measures(
        facts.hourly_fact(current_posts(posts), best_snapshots(authors), countries),
        "exact_value",
    )
    joined = classic_values.join(exact_values, [*HOUR_KEY, "measure"], "full").fillna(
        0, ["classic_value", "exact_value"]
    )
    return joined.filter(col("classic_value") != col("exact_value"))


def post_token_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mentions counted by the classic fact table: space-delimited country tokens per stored post text."""
    posts = STORED_POSTS.read(spark, data_dir)
    mentions = classic.token_mentions(posts, Vocabulary.of_countries(spark, data_dir))
    num_countries = (
        count("*")
        .over(Window.partitionBy(*HOUR_KEY, "tweet_id", "text_digest"))
        .cast("int")
    )
    return mentions.select(
        "tweet_id", "country", num_countries.alias("num_countries"), *HOUR_KEY
    )


def country_match_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored posts per country that classic token matching finds and misses, relative to phrase matching."""
    countries = Vocabulary.of_countries(spark, data_dir)
    texts = STORED_POSTS.read(spark, data_dir).select("tweet_id", "text").dropna()
    token_matches = countries.token_matches(texts).withColumn("is_token", lit(True))
    phrase_matches = countries.phrase_matches(texts).withColumn("is_token", lit(False))
    counts = (
        token_matches.unionByName(phrase_matches)
        .groupBy("country", "tweet_id")
        .agg(
            bool_or("is_token").alias("token"),
            bool_or(~col("is_token")).alias("phrase"),
        )
        .groupBy("country")
        .agg(
            count_if("token").alias("token_posts"),
            count_if("phrase").alias("phrase_posts"),
            count_if(col("phrase") & ~col("token")).alias("missed_posts"),
        )
    )
    return countries.terms.join(counts, "country", "left").fillna(0)


def hashtag_count_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the classic count of # signs after whitespace with the actual hashtag count for each stored hour."""
    counts = STORED_POSTS.read(spark, data_dir).select(
        *HOUR_KEY,
        spaced_hash_count("text").alias("signs"),
        hashtag_count("text").alias("tags"),
    )
    return counts.groupBy(*HOUR_KEY).agg(
        total("signs").alias("spaced_signs"),
        total("tags").alias("num_hashtags"),
        count_if(col("signs") > col("tags")).alias("overcounted_rows"),
        count_if(col("signs") < col("tags")).alias("undercounted_rows"),
    )


def post_author_join_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored posts per hour that the classic fact table's join to author snapshots drops or duplicates.

    A row is dropped if its author is unknown or has snapshots only in other hours, and duplicated if it matches
    several snapshots. ``joined_rows`` is the join's output row count.

    Results are derived from row counts per author and hour on each side; the audited join is never executed.
    """
    posts = STORED_POSTS.read(spark, data_dir).select(
        *AUTHOR_HOUR, lit(True).alias("is_post")
    )
    authors = STORED_AUTHORS.read(spark, data_dir).select(
        *AUTHOR_HOUR, lit(False).alias("is_post")
    )
    has_hour = size(array_compact(array(*HOUR_KEY))) == len(HOUR_KEY)
    join_key_counts = (
        posts.unionByName(authors.dropna(subset="author_id"))
        .groupBy(*AUTHOR_HOUR)
        .agg(
            count_if("is_post").alias("posts"),
            count_if(~col("is_post")).alias("snapshots"),
        )
        .withColumn(
            "is_known", F.max("snapshots").over(Window.partitionBy("author_id")) > 0
        )
        .withColumn("matches", when(has_hour, col("snapshots")).otherwise(0))
    )
    match_conditions = {
        "unknown_author": ~col("is_known"),
        "other_hour": col("is_known") & (col("matches") == 0),
        "matched_once": col("matches") == 1,
        "matched_many": col("matches") > 1,
    }
    return (
        join_key_counts.filter(col("posts") > 0)
        .groupBy(*HOUR_KEY)
        .agg(
            total("posts").alias("post_rows"),
            *(
                total(when(condition, col("posts"))).alias(name)
                for name, condition in match_conditions.items()
            ),
            total(col("posts") * col("matches")).alias("joined_rows"),
        )
    )
