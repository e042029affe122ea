"""Theme discovery using hashtag community detection and topic modelling."""

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_sort,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    log,
    min_by,
    octet_length,
    regexp_replace,
    size,
    struct,
    when,
)

from postwharf.functions.clock import hour_start
from postwharf.functions.text import hashtags, words
from postwharf.models.mixture import TopicMixture
from postwharf.operators.communities import find_communities
from postwharf.operators.joins import lookup_join
from postwharf.operators.picking import top_per_key
from postwharf.operators.products import TILE_SETTINGS, sparse_product
from postwharf.reports.posts import read_posts
from postwharf.session import overriding
from postwharf.sources.scratch import ScratchSpace, materialize
from postwharf.sources.tables import Warehouse

__all__ = ["hashtag_communities", "post_topics"]

_URL_OR_HANDLE_PATTERN = r"https?://\S+|@\w+"
_STOPWORD_WEIGHT = 0.05
_KEYWORDS_PER_TOPIC = 10


def hashtag_communities(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Cluster hashtags into themes: groups that co-occur more often than expected from their frequency.

    Returns one row per hashtag. A theme is named after its most frequent hashtag, and a hashtag that never co-occurs
    with another forms its own theme.
    """
    tags = array_distinct(hashtags("text")).alias("tags")
    with ScratchSpace(spark) as scratch:
        posts = scratch.keep(
            read_posts(spark, data_dir, warehouse).select("tweet_id", tags)
        )
        with overriding(spark, TILE_SETTINGS):
            graph = scratch.keep(_build_cooccurrence_graph(posts).hint("rebalance"))
        communities = find_communities(graph, scratch).toDF("hashtag", "community")
        members = scratch.keep(
            posts.select(explode("tags").alias("hashtag"))
            .groupBy("hashtag")
            .agg(count("*").alias("num_tweets"))
            .join(communities, "hashtag", "left")
            .withColumn("community", coalesce("community", "hashtag"))
        )
        themes = members.groupBy("community").agg(
            min_by("hashtag", struct(-col("num_tweets"), "hashtag")).alias("theme"),
            count("*").alias("theme_size"),
        )
        return materialize(
            lookup_join(members, themes, ["community"]).drop("community")
        )


def post_topics(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    topics: int = 16,
    seed: int = 1,
) -> DataFrame:
    """Fit a topic model and return each topic's keywords and hourly share of posts.

    Each post is assigned its most likely topic. All words are included, but stop words, numbers and very common words
    are down-weighted. Posts with no words are assigned a null topic, so that each hour's shares sum to 1.
    """
    clean_text = regexp_replace(coalesce("text", lit("")), _URL_OR_HANDLE_PATTERN, " ")
    with ScratchSpace(spark) as scratch:
        posts = scratch.keep(
            read_posts(spark, data_dir, warehouse).select(
                hour_start("created_at").alias("hour_start"),
                array_distinct(words(clean_text)).alias("words"),
            )
        )
        labelled = scratch.keep(
            TopicMixture(posts, _word_weight, topics, seed, scratch)
            .labelled()
            .drop("numbers")
        )
        counts = labelled.groupBy("hour_start", "topic").agg(
            count("*").alias("num_tweets")
        )
        share = col("num_tweets") / F.sum("num_tweets").over(
            Window.partitionBy("hour_start")
        )
        summary = counts.join(
            _extract_topic_keywords(labelled, scratch), "topic", "left"
        ).withColumn("post_share", share)
        return materialize(
            summary.select(
                "hour_start", "topic", "typical_words", "num_tweets", "post_share"
            )
        )


def _build_cooccurrence_graph(posts: DataFrame) -> DataFrame:
    """Build weighted edges, where each hashtag in a post splits a weight of 1 evenly across the post's other hashtags.

    A post with n hashtags produces n * (n - 1) edges, so they are computed with a tiled matrix product.
    """
    share = (1 / (size("tags") - 1)).alias("share")
    tags = posts.filter(size("tags") > 1).select(
        explode("tags").alias("hashtag"), "tweet_id", share
    )
    edges = sparse_product(tags, tags.select("tweet_id", "hashtag", lit(1.0))).toDF(
        "source", "target", "weight"
    )
    return edges.filter(col("source") != col("target"))


def _word_weight(word: Column) -> Column:
    is_noise = word.isin(
        StopWordsRemover.loadDefaultStopWords("english")
    ) | ~word.rlike(r"\p{L}")
    return when(is_noise | (octet_length(word) < 3), _STOPWORD_WEIGHT).otherwise(1.0)


def _extract_topic_keywords(labelled: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return the words that best distinguish each topic from the overall corpus."""
    counts = (
        labelled.select("topic", explode("words").alias("word"))
        .groupBy("topic", "word")
        .count()
    )
    counts = scratch.keep(counts)
    topic_totals = counts.groupBy("topic").agg(F.sum("count").alias("in_topic"))
    word_totals = counts.groupBy("word").agg(F.sum("count").alias("of_word"))
    lift = (
        col("count")
        / col("in_topic")
        * (counts.agg(F.sum("count")).first()[0] or 0)
        / col("of_word")
    )
    scored = lookup_join(
        lookup_join(counts, word_totals, ["word"]), topic_totals, ["topic"]
    )
    scored = scored.withColumn(
        "weight", _word_weight(col("word")) * col("count") * log(lift)
    )
    top_words = top_per_key(
        scored, ["topic"], [desc("weight"), "word"], _KEYWORDS_PER_TOPIC, "place"
    )
    sorted_words = array_sort(collect_list(struct("place", "word")))["word"]
    return top_words.groupBy("topic").agg(
        array_join(sorted_words, " ").alias("typical_words")
    )
