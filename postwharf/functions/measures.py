"""Measures shared across tables and reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, isnotnull, lit

from postwharf.schemas import COUNTERS, REACTIONS


def coalesce_to_zero(column: Column | str) -> Column:
    """Cast ``column`` to long, replacing null with 0."""
    return coalesce(column, lit(0)).cast("long")


def total(column: Column | str) -> Column:
    """Return the sum of ``column`` as a long, or 0 for empty or all-null input."""
    return coalesce_to_zero(F.sum(column))


def engagement() -> Column:
    """Sum likes, replies and quotes. Each may be near the 32-bit limit, so it is cast to long to avoid overflow."""
    likes, replies, quotes = (coalesce_to_zero(name) for name in COUNTERS.names)
    return likes + replies + quotes


def reaction_totals() -> list[Column]:
    """Return the sums of the three counters, aliased as likes, replies and quotes."""
    return [
        total(counter).alias(name)
        for counter, name in zip(COUNTERS.names, REACTIONS.names)
    ]


def profile_is_complete() -> Column:
    """Check that username, follower count and following count are non-null. Verified status may be null."""
    has_counts = isnotnull("author_followers_count") & isnotnull(
        "author_following_count"
    )
    return isnotnull("author_username") & has_counts
