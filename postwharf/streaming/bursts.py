"""Detect hashtag bursts by sessionizing hashtag uses into spans of continuous activity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    timestamp_micros,
    unix_micros,
)

from postwharf.functions.clock import MICROS_PER_SECOND, MINUTE_SECONDS
from postwharf.functions.text import hashtags
from postwharf.operators.dimensions import filter_usable_records
from postwharf.operators.joins import broadcast_if_small
from postwharf.operators.sessions import merge_spans, preaggregate_spans
from postwharf.schemas import LONG, STRING, TIMESTAMP, struct
from postwharf.sources.inputs import STAGED_POSTS
from postwharf.sources.journal import Journal, JournalSpec
from postwharf.sources.scratch import ScratchSpace
from postwharf.sources.tables import Warehouse
from postwharf.streaming.maintain import maintain_table

__all__ = ["stream_hashtag_bursts"]

BURST_GAP_SECONDS = 30 * MINUTE_SECONDS
MIN_BURST_USES = 3

HASHTAG_USES = JournalSpec(
    "hashtag_uses", struct(tweet_id=STRING, created_at=TIMESTAMP, hashtag=STRING)
)
# Stores every span, since a short one may grow into a burst. A span merged into an earlier one is tombstoned (0 uses).
BURSTS = JournalSpec(
    "hashtag_bursts",
    struct(hashtag=STRING, burst_start=TIMESTAMP),
    struct(burst_end=TIMESTAMP, uses=LONG),
    shown=f"uses >= {MIN_BURST_USES}",
    sort_by=("burst_end",),
)

_SPAN_COLUMNS = ("hashtag", "start", "end", "uses")


def update_bursts(arrived: DataFrame, batch: int, warehouse: Warehouse) -> None:
    """Deduplicate a micro-batch of hashtag uses, merge the new ones into their spans, and record the changes."""
    uses_journal = Journal(warehouse, HASHTAG_USES)
    bursts_journal = Journal(warehouse, BURSTS)
    with ScratchSpace(warehouse.spark) as scratch:
        new_uses = uses_journal.record_unseen(batch, scratch.keep(arrived.distinct()))
        existing_spans = scratch.keep(
            _find_mergeable_spans(new_uses, bursts_journal, batch)
        )
        new_spans = preaggregate_spans(
            new_uses.withColumn("uses", lit(1)),
            ["hashtag"],
            "created_at",
            BURST_GAP_SECONDS,
            ["uses"],
        )
        merged = merge_spans(
            existing_spans.union(new_spans), ["hashtag"], BURST_GAP_SECONDS, ["uses"]
        )

        previous = existing_spans.select(
            "hashtag",
            "start",
            col("end").alias("old_end"),
            col("uses").alias("old_uses"),
        )
        changed = merged.join(previous, ["hashtag", "start"], "full").filter(
            ~col("uses").eqNullSafe(col("old_uses"))
        )
        entries = changed.select(
            "hashtag", "start", coalesce("end", "old_end"), coalesce("uses", lit(0))
        )
        bursts_journal.record(batch, entries.toDF(*BURSTS.columns.names))


def stream_hashtag_bursts(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain a table of hashtag bursts: three or more uses with no gap longer than 30 minutes between them."""
    records = filter_usable_records(STAGED_POSTS.stream(spark, data_dir))
    uses = records.select(
        "tweet_id", "created_at", explode(hashtags("text")).alias("hashtag")
    )
    return maintain_table(BURSTS, uses, update_bursts, warehouse, every)


def _find_mergeable_spans(
    new_uses: DataFrame, bursts_journal: Journal, batch: int
) -> DataFrame:
    """Return the stored spans that are close enough to their hashtag's new uses to be merge candidates.

    A span's end time never decreases, so it is safe to filter journal entries on it before merging them.
    """
    gap_micros = BURST_GAP_SECONDS * MICROS_PER_SECOND
    since = unix_micros(F.min("created_at")) - gap_micros
    until = unix_micros(F.max("created_at")) + gap_micros
    global_cutoff = timestamp_micros(lit(new_uses.agg(since).first()[0]).cast("long"))
    bounds = broadcast_if_small(
        new_uses.groupBy("hashtag").agg(since.alias("since"), until.alias("until"))
    )
    entries = (
        bursts_journal.entries_before(batch)
        .filter(col("burst_end") >= global_cutoff)
        .join(bounds, "hashtag")
    )
    overlaps_bounds = (unix_micros("burst_end") >= col("since")) & (
        unix_micros("burst_start") <= col("until")
    )
    spans = bursts_journal.merged(entries.filter(overlaps_bounds))
    return (
        spans.filter(col("uses") > 0).select(*BURSTS.columns.names).toDF(*_SPAN_COLUMNS)
    )
