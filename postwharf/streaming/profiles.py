"""Maintain the current profile of each author."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, when

from postwharf.schemas import INT, PROFILE, STRING, TIMESTAMP, struct
from postwharf.sources.inputs import STAGED_POSTS
from postwharf.sources.journal import Journal, JournalSpec
from postwharf.sources.tables import Warehouse
from postwharf.streaming.maintain import maintain_table

__all__ = ["stream_author_profiles"]

_FIELDS = struct(PROFILE, author_tweet_count=INT)
_AS_OF_COLUMNS = {name: f"{name}_as_of" for name in _FIELDS.names}

# Each field is stored with its landing timestamp, so an out-of-order row cannot overwrite a newer value.
PROFILES = JournalSpec(
    "author_profiles",
    struct(author_id=STRING),
    struct(
        _FIELDS,
        first_seen_at=TIMESTAMP,
        last_seen_at=TIMESTAMP,
        **dict.fromkeys(_AS_OF_COLUMNS.values(), TIMESTAMP),
    ),
    {
        "first_seen_at": "min(first_seen_at)",
        "last_seen_at": "max(last_seen_at)",
        **{
            name: f"max(struct({as_of}, {name})).{name}"
            for name, as_of in _AS_OF_COLUMNS.items()
        },
        **{as_of: f"max({as_of})" for as_of in _AS_OF_COLUMNS.values()},
    },
)


def update_profiles(records: DataFrame, batch: int, warehouse: Warehouse) -> None:
    """Write one journal entry per author in a batch of staged records, without reading or rewriting stored profiles."""
    updates = records.filter(isnotnull("author_id")).withColumns(
        {
            "first_seen_at": col("landed_at"),
            "last_seen_at": col("landed_at"),
            **{
                as_of: when(isnotnull(name), col("landed_at"))
                for name, as_of in _AS_OF_COLUMNS.items()
            },
        }
    )
    profiles_journal = Journal(warehouse, PROFILES)
    profiles_journal.record(batch, profiles_journal.merged(updates))


def stream_author_profiles(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain the latest non-null value of each profile field per author. A null never overwrites a known value."""
    records = STAGED_POSTS.stream(spark, data_dir).select(
        "author_id", "landed_at", *_FIELDS.names
    )
    return maintain_table(PROFILES, records, update_profiles, warehouse, every).drop(
        *_AS_OF_COLUMNS.values()
    )
