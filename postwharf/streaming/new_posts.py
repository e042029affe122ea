"""Deduplicate the post stream so that each new post is emitted once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, isnull, min_by

from postwharf.operators.lines import parse_valid_records
from postwharf.schemas import LONG, STRING, TIMESTAMP, struct
from postwharf.sources.inputs import POST_LINES, STORED_POSTS
from postwharf.sources.journal import Journal, JournalSpec
from postwharf.sources.scratch import ScratchSpace
from postwharf.sources.tables import TableSpec, Warehouse
from postwharf.streaming.maintain import STREAM_BATCH, append_batch, maintain_table

__all__ = ["stream_new_posts"]

_FIRST_LINE = struct(tweet_id=STRING, line_id=LONG, created_at=TIMESTAMP)

NEW_POSTS = TableSpec("new_posts", _FIRST_LINE, STREAM_BATCH, rebalance=False)
KNOWN_IDS = JournalSpec("known_post_ids", struct(tweet_id=STRING))

# Each micro-batch must see all dimension files available at that point, regardless of their total size.
_UNLIMITED_BYTES = 2**62


def pass_on_new_posts(sightings: DataFrame, batch: int, warehouse: Warehouse) -> None:
    """Append the first line of each unseen post. Rows with a null ``line_id`` mark posts already in the dimension."""
    posts = sightings.groupBy("tweet_id").agg(
        F.min("line_id").alias("line_id"),
        min_by("created_at", "line_id").alias("created_at"),
        bool_or(isnull("line_id")).alias("is_stored"),
    )
    with ScratchSpace(warehouse.spark) as scratch:
        posts = scratch.keep(posts)
        new_ids = Journal(warehouse, KNOWN_IDS).record_unseen(batch, posts)
        append_batch(
            warehouse.table(NEW_POSTS),
            batch,
            posts.filter(~col("is_stored")).join(new_ids, "tweet_id"),
        )


def stream_new_posts(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    every: str | None = None,
) -> DataFrame:
    """Emit each post once, on first arrival, skipping posts that are already in the post dimension.

    The dimension is also streamed, so each of its files is read once and a micro-batch only checks a sorted ID index.
    """
    lines = parse_valid_records(POST_LINES.stream(spark, data_dir), "tweet_id").select(
        *_FIRST_LINE.names
    )
    stored_ids = (
        STORED_POSTS.stream(spark, data_dir, _UNLIMITED_BYTES)
        .select("tweet_id")
        .dropna()
    )
    return maintain_table(
        NEW_POSTS,
        lines.unionByName(stored_ids, allowMissingColumns=True),
        pass_on_new_posts,
        warehouse,
        every,
    )
