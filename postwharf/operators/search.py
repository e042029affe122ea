"""The keyword search that defines the feed: one keyword, one language and a range of recent days."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, timestamp_seconds, unix_date

from postwharf.functions.clock import DAY_SECONDS, HOUR_SECONDS
from postwharf.functions.text import has_phrase

# Default search parameters.
DEFAULT_KEYWORD = "egypt"
DEFAULT_LANGUAGE = "en"

# The search range covers 115 hours, from 23:00 UTC six days before the run date to 18:00 UTC one day before it.
_SEARCH_START_OFFSET_SECONDS = -6 * DAY_SECONDS + 23 * HOUR_SECONDS
_SEARCH_END_OFFSET_SECONDS = -1 * DAY_SECONDS + 18 * HOUR_SECONDS


def filter_matching_entries(
    entries: DataFrame, keyword: str, language: str
) -> DataFrame:
    """Return the page entries that match ``language`` exactly and contain a whole-word match for ``keyword``."""
    return entries.filter(
        (col("entry.lang") == language) & has_phrase("entry.text", keyword)
    )


def search_range_start(run_date: Column) -> Column:
    """Return the inclusive start timestamp of the search range for ``run_date``."""
    return _offset_from_midnight(run_date, _SEARCH_START_OFFSET_SECONDS)


def in_search_range(timestamp: Column, run_date: Column) -> Column:
    """Check whether ``timestamp`` is within the search range for ``run_date``. The end is exclusive."""
    return (timestamp >= search_range_start(run_date)) & (
        timestamp < _offset_from_midnight(run_date, _SEARCH_END_OFFSET_SECONDS)
    )


def _offset_from_midnight(date: Column, seconds: int) -> Column:
    return timestamp_seconds(unix_date(date).cast("long") * DAY_SECONDS + seconds)
