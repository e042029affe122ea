"""Deduplication rules for the post and author dimensions.

Both dimensions keep the maximum row under a total ordering, so the result is independent of duplicates, row order
and batch boundaries. Merging previously selected rows with new rows is equivalent to a full recompute.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull

from postwharf.functions.clock import hour_partition_columns
from postwharf.functions.measures import profile_is_complete
from postwharf.operators.picking import greatest_per_key
from postwharf.schemas import AUTHOR, HOUR_KEY, POST

VERSION_ORDER = (
    "like_count",
    "reply_count",
    "quote_count",
    "text",
    "created_at",
    "author_id",
)
SNAPSHOT_ORDER = (
    "verified",
    "author_followers_count",
    "author_following_count",
    "author_username",
)
AUTHOR_HOUR = ("author_id", *HOUR_KEY)


def filter_usable_records(records: DataFrame) -> DataFrame:
    """Return the records with a non-null post id and timestamp."""
    return records.filter(isnotnull("tweet_id") & isnotnull("created_at"))


def current_posts(records: DataFrame) -> DataFrame:
    """Deduplicate posts, keeping the version with the highest reaction counts, and add the hour partition columns."""
    return greatest_per_key(
        filter_usable_records(records), ["tweet_id"], VERSION_ORDER
    ).select(*POST.names, *hour_partition_columns())


def author_snapshots(records: DataFrame) -> DataFrame:
    """Extract the author profile from each record, with the hour partition columns of its post."""
    return records.select(*AUTHOR.names, *hour_partition_columns())


def best_snapshots(snapshots: DataFrame) -> DataFrame:
    """Keep one snapshot per author and hour, preferring complete profiles, then verified ones, then more followers."""
    order_by = [profile_is_complete().alias("complete"), *SNAPSHOT_ORDER]
    deduplicated = greatest_per_key(
        snapshots.dropna(subset=AUTHOR_HOUR), AUTHOR_HOUR, order_by
    )
    return deduplicated.select(*AUTHOR.names, *HOUR_KEY)


def current_authors(records: DataFrame) -> DataFrame:
    """Build the author dimension that corresponds to ``current_posts`` for the same records."""
    return best_snapshots(author_snapshots(filter_usable_records(records)))
