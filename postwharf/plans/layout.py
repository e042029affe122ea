"""Warehouse table definitions."""

from postwharf import schemas
from postwharf.schemas import HOUR, LONG, STRING, struct
from postwharf.sources.journal import JournalSpec
from postwharf.sources.tables import TableSpec

STAGING = TableSpec("staging", schemas.RECORD, HOUR)
COMPACTED_STAGING = TableSpec("compacted_staging", schemas.RECORD, HOUR)
BACKFILL_STAGING = TableSpec("backfill_staging", schemas.RECORD, HOUR)

POST_DIM = TableSpec("post_dim", schemas.POST, HOUR)
AUTHOR_DIM = TableSpec("author_dim", schemas.AUTHOR, HOUR)
PLACE_DIM = TableSpec("place_dim", schemas.TAGGED_PLACE, HOUR)
MEDIA_DIM = TableSpec("media_dim", schemas.ATTACHMENT, HOUR)

# An index of every hourly partition that has ever held each post, and an audit log of each load's merge actions.
POST_HOURS = JournalSpec("post_hours", struct(struct(tweet_id=STRING), HOUR))
POST_MERGES = TableSpec(
    "post_merges",
    struct(tweet_id=STRING, merge_action=STRING),
    struct(load=LONG),
    rebalance=False,
)

HOURLY_FACT = TableSpec("hourly_fact", schemas.HOURLY_FACT, HOUR, rebalance=False)
POST_AUTHOR_FACT = TableSpec("post_author_fact", schemas.POST_AUTHOR_FACT, HOUR)
USER_ACTIVITY_FACT = TableSpec("user_activity_fact", schemas.USER_ACTIVITY_FACT)
TOTALS_FACT = TableSpec("totals_fact", schemas.TOTALS_FACT)

# The classic loads allow duplicate keys, so they never share a table with the upsert loads.
CLASSIC_POST_DIM = TableSpec("classic_post_dim", schemas.POST, HOUR)
CLASSIC_AUTHOR_DIM = TableSpec("classic_author_dim", schemas.AUTHOR, HOUR)
CLASSIC_HOURLY_FACT = TableSpec(
    "classic_hourly_fact", schemas.HOURLY_FACT, HOUR, rebalance=False
)
