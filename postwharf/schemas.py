"""Schemas for all inputs and star schema tables, each declared once. Schema inference is never used."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()


def struct(*base_schemas: StructType, **fields: DataType) -> StructType:
    """Build a struct from the fields of ``base_schemas`` followed by the named ``fields``, all nullable."""
    base_fields = [field for schema in base_schemas for field in schema.fields]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in fields.items()]
    )


# The UTC hour in which a post was created: the partition key of the landing, dimension and fact tables.
HOUR = struct(year=INT, month=INT, day=INT, hour=INT)
HOUR_KEY = tuple(HOUR.names)

COUNTERS = struct(like_count=INT, reply_count=INT, quote_count=INT)
PROFILE = struct(
    author_username=STRING,
    verified=BOOLEAN,
    author_followers_count=INT,
    author_following_count=INT,
)
PLACE_DETAILS = struct(
    name=STRING,
    full_name=STRING,
    country=STRING,
    country_code=STRING,
    place_type=STRING,
)

# Search API response: posts, plus lookup lists that are valid only within that response.
ENTRY = struct(
    id=STRING,
    text=STRING,
    created_at=STRING,
    author_id=STRING,
    lang=STRING,
    source=STRING,
    conversation_id=STRING,
    in_reply_to_user_id=STRING,
    referenced_tweets=ArrayType(struct(type=STRING, id=STRING)),
    public_metrics=COUNTERS,
    geo=struct(place_id=STRING),
    attachments=struct(media_keys=ArrayType(STRING)),
)
USER = struct(
    id=STRING,
    username=STRING,
    verified=BOOLEAN,
    public_metrics=struct(followers_count=INT, following_count=INT, tweet_count=INT),
)
PLACE = struct(struct(id=STRING), PLACE_DETAILS)
MEDIA = struct(media_key=STRING, type=STRING, url=STRING)
RESPONSE = struct(
    data=ArrayType(ENTRY),
    includes=struct(
        users=ArrayType(USER), places=ArrayType(PLACE), media=ArrayType(MEDIA)
    ),
    meta=struct(result_count=INT, next_token=STRING),
)
RAW_RESPONSE = struct(
    response_id=LONG, fetched_at=TIMESTAMP, status_code=INT, body=STRING
)
PAGE = struct(
    struct(page_id=LONG, run_id=LONG, fetched_at=TIMESTAMP, request_token=STRING),
    RESPONSE,
)

# The flattened post record, serialized as one JSON line, and its representations from ingestion to staging.
RECORD = struct(
    struct(tweet_id=STRING, text=STRING, created_at=TIMESTAMP),
    COUNTERS,
    struct(author_id=STRING),
    PROFILE,
    author_tweet_count=INT,
)
WIRE_RECORD = struct(
    **{
        field.name: STRING if field.dataType == TIMESTAMP else field.dataType
        for field in RECORD
    }
)
LINE = struct(line_id=LONG, batch_id=LONG, received_at=TIMESTAMP, value=STRING)
STAGED_RECORD = struct(RECORD, landed_at=TIMESTAMP)

# Dimension and fact schemas, excluding partition columns.
POST = struct(
    struct(tweet_id=STRING, author_id=STRING, text=STRING, created_at=TIMESTAMP),
    COUNTERS,
)
AUTHOR = struct(struct(author_id=STRING), PROFILE)
TAGGED_PLACE = struct(struct(place_id=STRING), PLACE_DETAILS)
ATTACHMENT = struct(struct(tweet_id=STRING), MEDIA)
HOURLY_FACT = struct(
    num_tweets=LONG,
    num_verified=LONG,
    total_text_length=LONG,
    most_recent_tweet_id=STRING,
    num_authors=LONG,
    num_hashtags=LONG,
    num_mentioned_country=LONG,
    most_mentioned_country=STRING,
)
REACTIONS = struct(likes=LONG, replies=LONG, quotes=LONG)
USER_ACTIVITY_FACT = struct(
    struct(
        author_id=STRING,
        num_tweets=LONG,
        active_hours=LONG,
        first_post_at=TIMESTAMP,
        last_post_at=TIMESTAMP,
    ),
    REACTIONS,
)
POST_AUTHOR_FACT = struct(
    struct(
        tweet_id=STRING,
        author_id=STRING,
        text=STRING,
        created_at=TIMESTAMP,
        engagement=LONG,
    ),
    PROFILE,
)
TOTALS_FACT = struct(
    struct(num_tweets=LONG, num_authors=LONG, num_verified=LONG, num_hashtags=LONG),
    REACTIONS,
)

COUNTRY_NAME = struct(country_name=STRING)
SEARCH_RULE = struct(rule_id=LONG, keyword=STRING, lang=STRING)
