"""Reports on conversation threads and the author reply graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    get,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    stack,
    when,
)

from postwharf.functions.measures import total
from postwharf.operators.graph import connected_components, find_forest_roots, page_rank
from postwharf.operators.joins import lookup_join
from postwharf.operators.pages import entry_parent_ids, entry_time, get_latest_entries
from postwharf.sources.inputs import SEARCH_PAGES
from postwharf.sources.scratch import ScratchSpace, materialize

__all__ = [
    "author_influence_rank",
    "author_reply_components",
    "author_reply_edges",
    "conversation_summary",
    "post_reference_counts",
    "reply_thread_depths",
]

# Maps each post reference type to its output count column.
_LINK_COUNTS = {"replied_to": "replies", "quoted": "quotes", "retweeted": "reposts"}


def conversation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each conversation: post, participant and like counts, time range and root post author.

    ``opener_id`` is the author of the post whose id is the conversation id, or null if that post was not collected.
    """
    pages = SEARCH_PAGES.read(spark, data_dir)
    posts = get_latest_entries(
        pages, "conversation_id", "author_id", "public_metrics", "created_at"
    ).select(
        "tweet_id",
        "entry.conversation_id",
        "entry.author_id",
        "entry.public_metrics.like_count",
        entry_time().alias("created_at"),
    )
    return (
        posts.dropna(subset="conversation_id")
        .groupBy("conversation_id")
        .agg(
            count("*").alias("num_tweets"),
            count_distinct("author_id").alias("num_authors"),
            F.min("created_at").alias("first_post_at"),
            F.max("created_at").alias("last_post_at"),
            total("like_count").alias("likes"),
            F.max(
                when(col("tweet_id") == col("conversation_id"), col("author_id"))
            ).alias("opener_id"),
        )
    )


def post_reference_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the collected replies, quotes and reposts that reference each post, and flag missing originals.

    ``responders`` is the number of distinct authors of the referencing posts. An original that is not ``collected``
    is a candidate for a backfill.
    """
    pages = SEARCH_PAGES.read(spark, data_dir)
    posts = get_latest_entries(pages, "author_id", "referenced_tweets").select(
        "tweet_id", "entry.*"
    )
    counts = (
        posts.select("author_id", inline(array_distinct("referenced_tweets")))
        .filter(isnotnull("id") & col("type").isin(*_LINK_COUNTS))
        .groupBy(col("id").alias("tweet_id"))
        .agg(
            *(
                count_if(col("type") == ref_type).alias(name)
                for ref_type, name in _LINK_COUNTS.items()
            ),
            count_distinct("author_id").alias("responders"),
        )
    )
    originals = posts.select("tweet_id", lit(True).alias("collected"), "author_id")
    return counts.join(originals, "tweet_id", "left").fillna(False, "collected")


def reply_thread_depths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each post's thread root among the collected posts, and its reply depth from that root.

    ``cut_off`` indicates that the root is itself a reply to a post that was not collected. A post whose parent
    chain contains a cycle has no root.
    """
    entries = get_latest_entries(
        SEARCH_PAGES.read(spark, data_dir), "referenced_tweets"
    )
    with ScratchSpace(spark) as scratch:
        posts = scratch.keep(
            entries.select("tweet_id", get(entry_parent_ids(), 0).alias("parent"))
        )
        edges = lookup_join(
            posts.dropna(),
            posts.select(col("tweet_id").alias("parent")),
            ["parent"],
            "left_semi",
        )
        node_roots = find_forest_roots(
            edges.toDF("node", "parent"), scratch
        ).withColumn("tweet_id", col("node"))
        is_root = isnull("node")
        post_depths = posts.join(node_roots, "tweet_id", "left").select(
            "tweet_id",
            when(is_root, col("tweet_id")).otherwise(col("root")).alias("root_id"),
            when(is_root, 0).otherwise(col("depth")).cast("int").alias("depth"),
        )
        roots = posts.select(
            col("tweet_id").alias("root_id"), isnotnull("parent").alias("cut_off")
        )
        return materialize(lookup_join(post_depths, roots, ["root_id"]))


def author_reply_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the replies for each directed pair of distinct authors, along with the count in the reverse direction."""
    is_ascending = col("source") < col("target")
    pairs = (
        _read_reply_edges(spark, data_dir)
        .filter(col("source") != col("target"))
        .groupBy(
            least("source", "target").alias("low"),
            greatest("source", "target").alias("high"),
        )
        .agg(count_if(is_ascending).alias("up"), count_if(~is_ascending).alias("down"))
    )
    directed_edges = stack(
        lit(2), "low", "high", "up", "down", "high", "low", "down", "up"
    )
    return (
        pairs.select(directed_edges)
        .toDF("author_id", "target_id", "replies", "replies_back")
        .filter(col("replies") > 0)
    )


def author_influence_rank(
    spark: SparkSession, data_dir: str, damping: float = 0.85, iterations: int = 20
) -> DataFrame:
    """Score authors by weighted PageRank on the reply graph, so replies from influential authors count for more.

    Scores sum to 1. Self-replies are excluded.
    """
    replies = _read_reply_edges(spark, data_dir).filter(col("source") != col("target"))
    edges = replies.groupBy("source", "target").agg(count("*").alias("weight"))
    return page_rank(edges, damping, iterations).toDF("author_id", "influence")


def author_reply_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the reply graph, to distinguish the main discussion from isolated groups.

    A component is identified by its smallest author id. An author who sends and receives no replies is a singleton.
    """
    edges = materialize(_read_reply_edges(spark, data_dir).distinct())
    authors = (
        edges.select(explode(array("source", "target")).alias("node"))
        .dropna()
        .distinct()
    )
    component_labels = connected_components(edges.dropna())
    members = authors.join(component_labels, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )
    sizes = component_labels.groupBy("component").agg((count("*") + 1).alias("size"))
    return (
        lookup_join(members, sizes, ["component"])
        .fillna(1, "size")
        .toDF("author_id", "component_id", "component_size")
    )


def _read_reply_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's author as ``source`` and the replied-to author as ``target``; either may be null."""
    posts = get_latest_entries(
        SEARCH_PAGES.read(spark, data_dir), "author_id", "in_reply_to_user_id"
    )
    return posts.select("entry.*").toDF("source", "target")
