"""Exact distinct counts per time window, for the live dashboard.

A window starts every five minutes, so twelve start in each hour. For each hour, label and member, the stream stores a
12-bit mask of the windows in which the member has been counted. Each micro-batch writes only the newly set bits and
their count per window. A window's distinct count is the sum of these increments, so nothing is ever recounted, and
sliding windows need no more rows than tumbling ones.
"""

from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    bitwise_not,
    call_function,
    coalesce,
    col,
    getbit,
    inline,
    lit,
    pmod,
    posexplode,
    shiftright,
    when,
)

from postwharf.functions.clock import (
    HOUR_SECONDS,
    MINUTE_SECONDS,
    periods_since_epoch,
    period_start,
)
from postwharf.functions.measures import total
from postwharf.operators.lines import parse_valid_records
from postwharf.operators.vocabulary import Vocabulary
from postwharf.schemas import INT, LONG, STRING, TIMESTAMP, struct
from postwharf.sources.inputs import POST_LINES
from postwharf.sources.journal import Journal, JournalSpec
from postwharf.sources.scratch import ScratchSpace
from postwharf.sources.tables import Warehouse
from postwharf.streaming.maintain import maintain_table

__all__ = ["stream_live_counters", "stream_sliding_country_counts"]

STEP_SECONDS = 5 * MINUTE_SECONDS
STEPS_PER_HOUR = HOUR_SECONDS // STEP_SECONDS

_MEMBER_KEY = struct(hour_number=LONG, label=STRING, member=STRING)
_MEASURES = struct(num_tweets=LONG, num_authors=LONG, num_verified=LONG)
_SUM_AGGREGATES = {name: f"sum({name})" for name in _MEASURES.names}

LIVE_COUNTERS = JournalSpec(
    "live_counters", struct(window_start=TIMESTAMP), _MEASURES, _SUM_AGGREGATES
)
LIVE_MEMBERS = JournalSpec(
    "live_counters_members",
    _MEMBER_KEY,
    struct(windows=INT),
    {"windows": "bit_or(windows)"},
)
SLIDING_COUNTS = JournalSpec(
    "sliding_country_counts",
    struct(window_start=TIMESTAMP, country=STRING),
    struct(num_tweets=LONG),
    _SUM_AGGREGATES,
)
SLIDING_MEMBERS = replace(LIVE_MEMBERS, name="sliding_country_members")


def count_new_members(
    events: DataFrame, batch: int, members_journal: Journal, window_steps: int
) -> DataFrame:
    """Update the membership journal and return the number of new ``members`` per window and label.

    ``events`` must have ``created_at``, ``label`` and ``member`` columns. Windows are ``window_steps`` five-minute
    steps long, up to one hour.
    """
    with ScratchSpace(events.sparkSession) as scratch:
        masks = scratch.keep(_build_window_bitmasks(events, window_steps))
        stored_masks = members_journal.look_up(
            batch, masks, _MEMBER_KEY.names
        ).withColumnRenamed("windows", "taken")
        new_bits = col("windows").bitwiseAND(bitwise_not(coalesce("taken", lit(0))))
        delta_masks = masks.join(stored_masks, _MEMBER_KEY.names, "left").withColumn(
            "windows", new_bits
        )
        new_members = members_journal.record(
            batch, delta_masks.filter(col("windows") != 0)
        )

    window_counts = array(
        *(F.sum(getbit("windows", lit(step))) for step in range(STEPS_PER_HOUR))
    )
    hourly_counts = new_members.groupBy("hour_number", "label").agg(
        window_counts.alias("counts")
    )
    windows = hourly_counts.select(
        "*", posexplode("counts").alias("step", "members")
    ).filter(col("members") > 0)
    window_start = period_start(
        col("hour_number") * STEPS_PER_HOUR + col("step"), STEP_SECONDS
    )
    return windows.select(window_start.alias("window_start"), "label", "members")


def update_live_counters(lines: DataFrame, batch: int, warehouse: Warehouse) -> None:
    """Update the five-minute counters from a micro-batch of lines."""
    members = {
        "num_tweets": col("tweet_id"),
        "num_authors": col("author_id"),
        "num_verified": when(col("verified"), col("tweet_id")),
    }
    records = parse_valid_records(lines, "author_id", "verified").withColumns(members)
    events = records.unpivot("created_at", list(members), "label", "member").dropna()
    counts = count_new_members(
        events, batch, Journal(warehouse, LIVE_MEMBERS), window_steps=1
    )
    aggregates = (
        total(when(col("label") == name, col("members"))).alias(name)
        for name in members
    )
    Journal(warehouse, LIVE_COUNTERS).record(
        batch, counts.groupBy("window_start").agg(*aggregates)
    )


def update_sliding_counts(
    lines: DataFrame, batch: int, warehouse: Warehouse, countries: Vocabulary
) -> None:
    """Update the one-hour sliding window counts for the countries mentioned in a micro-batch of lines."""
    mentions = countries.phrase_matches(
        parse_valid_records(lines, "text").select("created_at", "tweet_id", "text")
    )
    events = mentions.withColumnsRenamed({"country": "label", "tweet_id": "member"})
    counts = count_new_members(
        events, batch, Journal(warehouse, SLIDING_MEMBERS), window_steps=STEPS_PER_HOUR
    )
    country_counts = counts.withColumnsRenamed(
        {"label": "country", "members": "num_tweets"}
    )
    Journal(warehouse, SLIDING_COUNTS).record(batch, country_counts)


def stream_live_counters(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain distinct counts of posts, authors and verified posts per five-minute tumbling window.

    Windows use the post's event time, so a late line updates an earlier window. Duplicate lines have no effect.
    """
    lines = POST_LINES.stream(spark, data_dir)
    return maintain_table(LIVE_COUNTERS, lines, update_live_counters, warehouse, every)


def stream_sliding_country_counts(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain distinct counts of posts mentioning each country, in one-hour windows that slide every five minutes."""
    process_batch = partial(
        update_sliding_counts, countries=Vocabulary.of_countries(spark, data_dir)
    )
    return maintain_table(
        SLIDING_COUNTS,
        POST_LINES.stream(spark, data_dir),
        process_batch,
        warehouse,
        every,
    )


def _build_window_bitmasks(events: DataFrame, window_steps: int) -> DataFrame:
    """Build a bitmask per hour, label and member of the windows that start in that hour and contain its events."""
    hour = periods_since_epoch("created_at", HOUR_SECONDS)
    step = pmod(
        periods_since_epoch("created_at", STEP_SECONDS), lit(STEPS_PER_HOUR)
    ).cast("int")
    # The low 12 bits represent the previous hour, and the high 12 bits the event's own hour.
    bitmask = call_function(
        "shiftleft", lit(2**window_steps - 1), STEPS_PER_HOUR + step + 1 - window_steps
    )

    def build_entry(hour_number: Column, window_mask: Column) -> Column:
        return F.struct(hour_number.alias("hour_number"), window_mask.alias("windows"))

    hourly_masks = array(
        build_entry(hour - 1, bitmask.bitwiseAND(2**STEPS_PER_HOUR - 1)),
        build_entry(hour, shiftright(bitmask, STEPS_PER_HOUR)),
    )
    return (
        events.select("label", "member", inline(hourly_masks))
        .filter(col("windows") != 0)
        .groupBy(*_MEMBER_KEY.names)
        .agg(bit_or("windows").alias("windows"))
    )
