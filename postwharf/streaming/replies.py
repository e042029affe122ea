"""Streaming join of replies to their parent posts, regardless of arrival order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode_outer, unix_millis

from postwharf.functions.clock import DAY_SECONDS
from postwharf.operators.dimensions import filter_usable_records
from postwharf.operators.joins import lookup_join
from postwharf.operators.pages import entry_parent_ids, entry_time, explode_page_entries
from postwharf.schemas import LONG, STRING, TIMESTAMP, struct
from postwharf.sources.inputs import SEARCH_PAGES
from postwharf.sources.journal import Journal, JournalSpec
from postwharf.sources.scratch import ScratchSpace
from postwharf.sources.tables import TableSpec, Warehouse
from postwharf.streaming.maintain import STREAM_BATCH, append_batch, maintain_table

__all__ = ["stream_reply_matching"]

_MAX_DELAY_MS = DAY_SECONDS * 1000
_PAIR = struct(reply_id=STRING, parent_id=STRING, delay_ms=LONG)

# Replies remain in state after matching because a duplicate parent with a different timestamp may still arrive.
PARENTS = JournalSpec("reply_parents", struct(parent_id=STRING, parent_at=TIMESTAMP))
REPLIES = JournalSpec(
    "replies_by_parent", struct(parent_id=STRING, reply_id=STRING, reply_at=TIMESTAMP)
)
KNOWN_PAIRS = JournalSpec("known_reply_pairs", _PAIR)
REPLY_PAIRS = TableSpec("reply_pairs", _PAIR, STREAM_BATCH, rebalance=False)


def match_replies(posts: DataFrame, batch: int, warehouse: Warehouse) -> None:
    """Record a micro-batch of posts in the journals and append any reply-parent pairs not already in the output."""
    parent_journal, reply_journal, pair_journal = (
        Journal(warehouse, spec) for spec in (PARENTS, REPLIES, KNOWN_PAIRS)
    )
    with ScratchSpace(warehouse.spark) as scratch:
        posts = scratch.keep(filter_usable_records(posts).distinct())
        parents_df = (
            posts.select("tweet_id", "created_at").distinct().toDF(*PARENTS.key.names)
        )
        replies_df = (
            posts.select("parent_id", "tweet_id", "created_at")
            .dropna()
            .toDF(*REPLIES.key.names)
        )
        new_parents_df = parent_journal.record_unseen(batch, parents_df)
        new_replies_df = reply_journal.record_unseen(batch, replies_df)

        candidate_replies_df = new_replies_df.union(
            reply_journal.look_up(batch, new_parents_df, ["parent_id"])
        )
        candidate_parents_df = new_parents_df.union(
            parent_journal.look_up(batch, new_replies_df, ["parent_id"])
        )
        delay_ms = unix_millis("reply_at") - unix_millis("parent_at")
        matched_df = lookup_join(
            candidate_replies_df, candidate_parents_df, ["parent_id"], "inner"
        ).filter(delay_ms.between(0, _MAX_DELAY_MS))
        pairs_df = scratch.keep(
            matched_df.select(
                "reply_id", "parent_id", delay_ms.alias("delay_ms")
            ).distinct()
        )
        append_batch(
            warehouse.table(REPLY_PAIRS),
            batch,
            pair_journal.record_unseen(batch, pairs_df),
        )


def stream_reply_matching(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    trigger_interval: str | None = None,
) -> DataFrame:
    """Match each reply to its parent post if it was posted within 24 hours, and compute the reply delay.

    The two posts may arrive in either order, with no limit on lateness. Replies whose parent never arrives produce
    no output.
    """
    posts_df = explode_page_entries(
        SEARCH_PAGES.stream(spark, data_dir), "id", "created_at", "referenced_tweets"
    ).select(
        col("entry.id").alias("tweet_id"),
        entry_time().alias("created_at"),
        explode_outer(entry_parent_ids()).alias("parent_id"),
    )
    return maintain_table(
        REPLY_PAIRS, posts_df, match_replies, warehouse, trigger_interval
    )
