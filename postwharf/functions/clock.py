"""UTC date and time helpers. All are epoch-based, so results are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    dayofmonth,
    floor,
    lit,
    lpad,
    month,
    pmod,
    timestamp_add,
    timestamp_millis,
    timestamp_seconds,
    unix_millis,
    unix_seconds,
    when,
    year,
)

MINUTE_SECONDS = 60
HOUR_SECONDS = 60 * MINUTE_SECONDS
DAY_SECONDS = 24 * HOUR_SECONDS
MICROS_PER_SECOND = 1_000_000

# Search service format: 2024-01-02T03:04:05Z, with any number of decimals. Wire format: 2024-01-02 03:04:05.678.
_SERVICE_TIME_PATTERN = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?Z\z"
_WIRE_TIME_PATTERN = r"\A\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\.\d{3}\z"


def periods_since_epoch(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the number of whole periods of ``period_seconds`` between the epoch and ``timestamp``."""
    return floor(unix_seconds(timestamp) / period_seconds)


def period_start(period_index: Column, period_seconds: int) -> Column:
    """Return the start timestamp of a period, given its index from ``periods_since_epoch``."""
    return timestamp_seconds(period_index * period_seconds)


def hour_start(timestamp: Column | str) -> Column:
    """Truncate ``timestamp`` to the start of its UTC hour."""
    return period_start(periods_since_epoch(timestamp, HOUR_SECONDS), HOUR_SECONDS)


def day_start(timestamp: Column | str) -> Column:
    """Truncate ``timestamp`` to the start of its UTC day."""
    return period_start(periods_since_epoch(timestamp, DAY_SECONDS), DAY_SECONDS)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of ``timestamp``."""
    return date_from_unix_date(periods_since_epoch(timestamp, DAY_SECONDS).cast("int"))


def hour_of_day(timestamp: Column | str) -> Column:
    """Return the UTC hour of ``timestamp``, from 0 to 23."""
    return pmod(periods_since_epoch(timestamp, HOUR_SECONDS), lit(24)).cast("int")


def hour_partition_columns(timestamp: Column | str = "created_at") -> list[Column]:
    """Return the year, month, day and hour partition columns. All are null if ``timestamp`` is null."""
    date = utc_date(timestamp)
    return [
        year(date).alias("year"),
        month(date).alias("month"),
        dayofmonth(date).alias("day"),
        hour_of_day(timestamp).alias("hour"),
    ]


def parse_service_time(text: Column) -> Column:
    """Parse a search service timestamp, truncated to milliseconds. Return null for any other input."""
    return when(
        text.rlike(_SERVICE_TIME_PATTERN),
        timestamp_millis(unix_millis(text.try_cast("timestamp_ltz"))),
    )


def parse_wire_time(text: Column) -> Column:
    """Parse a UTC timestamp in the JSON wire format. Return null for any other input."""
    return when(
        text.rlike(_WIRE_TIME_PATTERN), concat(text, lit("Z")).try_cast("timestamp_ltz")
    )


def format_wire_time(timestamp: Column | str) -> Column:
    """Format ``timestamp`` for the JSON wire format: UTC, truncated to milliseconds, with no offset."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    whole_seconds = timestamp_add("SECOND", unix_seconds(timestamp), epoch).cast(
        "string"
    )
    millis = pmod(unix_millis(timestamp), lit(1000)).cast("string")
    return concat(whole_seconds, lit("."), lpad(millis, 3, "0"))
