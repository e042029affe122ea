"""Flatten search responses. Authors, places and media are looked up within each page to avoid a shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_position,
    arrays_zip,
    col,
    exists,
    explode,
    get,
    inline,
    isnotnull,
    isnull,
    max_by,
    posexplode,
    struct,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from postwharf import schemas
from postwharf.functions.clock import hour_partition_columns, parse_service_time
from postwharf.functions.wire import parse_json_items, parse_json_object

HTTP_OK = 200

# The response schema leaves each entry and user as raw JSON. The post schema has the entry fields a record needs.
_RESPONSE_LISTS_SCHEMA = schemas.struct(
    data=ArrayType(schemas.STRING),
    includes=schemas.struct(users=ArrayType(schemas.STRING)),
)
_POST_SCHEMA = StructType(
    [
        schemas.ENTRY[name]
        for name in ("id", "text", "created_at", "author_id", "public_metrics")
    ]
)


def parse_responses(responses: DataFrame) -> DataFrame:
    """Parse raw responses, adding ``data``, ``users`` and an ``outcome`` of failed, unreadable, empty or ok.

    The body of a failed request is never parsed, even if it contains posts. An entry that is not a JSON object gets
    null fields and does not affect the other entries.
    """
    succeeded = col("status_code") == HTTP_OK
    parsed = responses.withColumn(
        "_page", parse_json_object(when(succeeded, col("body")), _RESPONSE_LISTS_SCHEMA)
    )
    outcome = (
        when(~succeeded, "failed")
        .when(isnull("_page"), "unreadable")
        .when(exists("_page.data", lambda entry: entry.isNotNull()), "ok")
        .otherwise("empty")
    )
    parsed_arrays = struct(
        parse_json_items(col("_page.data"), _POST_SCHEMA).alias("data"),
        parse_json_items(col("_page.includes.users"), schemas.USER).alias("users"),
    )
    # Emit the arrays through a generator so that users are parsed once, not again for each entry that looks them up.
    return parsed.select(
        *responses.columns, outcome.alias("outcome"), inline(array(parsed_arrays))
    )


def explode_page_entries(pages: DataFrame, *fields: str) -> DataFrame:
    """Explode pages to one row per post, with the ``entry`` struct, its position ``entry_no`` and the page columns.

    The page columns include the lookup arrays ``users``, ``places`` and ``media``.

    Spark reads every field of an exploded struct, including the text. Pass the required ``fields`` to prune the
    others from the scan; a null entry then appears as a struct whose fields are all null.
    """
    data = (
        arrays_zip(*(col(f"data.{name}").alias(name) for name in fields))
        if fields
        else col("data")
    )
    flattened = pages.select("*", "includes.*").drop("includes")
    entries = flattened.select("*", posexplode(data).alias("_index", "entry")).filter(
        isnotnull("entry")
    )
    return entries.withColumn("entry_no", col("_index") + 1).drop("data", "_index")


def find_first_by_field(items: Column | str, field: str, value: Column) -> Column:
    """Return the first struct in the array ``items`` whose ``field`` equals ``value``, or null if none matches."""
    items = col(items) if isinstance(items, str) else items
    return get(items, (array_position(items.getField(field), value) - 1).cast("int"))


def entry_time() -> Column:
    """Return the entry's creation timestamp, or null if it cannot be parsed."""
    return parse_service_time(col("entry.created_at"))


def entry_place() -> Column:
    """Look up the entry's tagged place in its page's ``places`` array."""
    return find_first_by_field("places", "id", col("entry.geo.place_id"))


def entry_media_keys() -> Column:
    """Return the distinct media keys of the entry's attachments."""
    return array_distinct(array_compact("entry.attachments.media_keys"))


def entry_parent_ids() -> Column:
    """Return the ids of the posts that the entry replies to, in their original order."""
    return F.filter(
        "entry.referenced_tweets", lambda reference: reference["type"] == "replied_to"
    ).getField("id")


def to_post_records(entries: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Flatten entries into post records, ``keep`` columns first. Profile fields are null if the page omits the user."""
    with_author = entries.withColumn(
        "_author", find_first_by_field("users", "id", col("entry.author_id"))
    )
    return with_author.select(
        *keep,
        col("entry.id").alias("tweet_id"),
        "entry.text",
        entry_time().alias("created_at"),
        "entry.public_metrics.*",
        "entry.author_id",
        col("_author.username").alias("author_username"),
        "_author.verified",
        *(
            col(f"_author.public_metrics.{name}").alias(f"author_{name}")
            for name in schemas.USER["public_metrics"].dataType.names
        ),
    )


def get_latest_entries(pages: DataFrame, *fields: str, **exprs: Column) -> DataFrame:
    """Deduplicate posts, keeping each post's first entry in the latest page that contains it.

    Returns ``tweet_id`` and an ``entry`` struct with the given ``fields``. If ``exprs`` are given, they replace the
    ``entry`` column. They are evaluated before deduplication, so they can use both the entry's fields and the page's
    lookup arrays.
    """
    entries = explode_page_entries(pages, "id", *fields).filter(isnotnull("entry.id"))
    exprs = exprs or {"entry": col("entry").dropFields("id")}
    payload = struct(*(expr.alias(name) for name, expr in exprs.items()))
    latest = max_by(payload, struct("page_id", -col("entry_no"))).alias("_latest")
    return (
        entries.groupBy(col("entry.id").alias("tweet_id"))
        .agg(latest)
        .select("tweet_id", "_latest.*")
    )


def extract_tagged_places(pages: DataFrame) -> DataFrame:
    """Return the place and hour of each post with a valid timestamp and a place found in its page; keep duplicates."""
    geotagged = explode_page_entries(pages, "created_at", "geo").filter(
        isnotnull("entry.geo.place_id")
    )
    matched = geotagged.select(
        entry_place().alias("place"), entry_time().alias("created_at")
    ).dropna()
    return matched.select("place.*", *hour_partition_columns()).withColumnRenamed(
        "id", "place_id"
    )


def attachments(pages: DataFrame) -> DataFrame:
    """Extract attachments of posts with an id and a valid timestamp. Type and url are null if the page omits them."""
    entries = explode_page_entries(pages, "id", "created_at", "attachments")
    with_media = entries.withColumn("media_key", explode(entry_media_keys())).select(
        col("entry.id").alias("tweet_id"),
        entry_time().alias("created_at"),
        "media_key",
        find_first_by_field("media", "media_key", col("media_key")).alias("media"),
    )
    valid = with_media.dropna(subset=["tweet_id", "created_at"])
    return valid.select(
        "tweet_id", "media_key", "media.type", "media.url", *hour_partition_columns()
    )
