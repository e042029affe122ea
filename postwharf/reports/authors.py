"""Reports on author profiles and activity over time."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    date_add,
    datediff,
    desc,
    explode,
    first,
    isnotnull,
    lag,
    last,
    lead,
    lit,
    sequence,
    when,
)

from postwharf.functions.clock import MINUTE_SECONDS, utc_date
from postwharf.functions.measures import engagement
from postwharf.operators.dimensions import AUTHOR_HOUR, best_snapshots
from postwharf.operators.joins import lookup_join
from postwharf.operators.ordered import (
    bucket_by_time,
    with_neighbours,
    with_running_totals,
)
from postwharf.operators.picking import greatest_per_key
from postwharf.operators.sessions import sessionize
from postwharf.reports.posts import read_posts
from postwharf.schemas import BOOLEAN, HOUR_KEY, INT, PROFILE, STRING, TIMESTAMP, struct
from postwharf.sources.inputs import STAGED_POSTS, STORED_AUTHORS, STORED_POSTS
from postwharf.sources.scratch import ScratchSpace
from postwharf.sources.tables import TableSpec, Warehouse

__all__ = [
    "author_posting_sessions",
    "author_profile_history",
    "author_retention_cohorts",
    "author_share_of_voice",
    "daily_follower_growth",
    "post_profile_asof",
]

PROFILE_HISTORY = TableSpec(
    "author_profile_history",
    struct(
        author_id=STRING,
        version_no=INT,
        author_username=STRING,
        verified=BOOLEAN,
        valid_from=TIMESTAMP,
        valid_to=TIMESTAMP,
    ),
)


def author_profile_history(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of each author's username and verified status, without gaps or overlaps.

    A new version starts when a record with different values lands, including a change of case or a revert to an
    earlier username. The current version has a null ``valid_to``.
    """
    tracked_cols = ["verified", "author_username"]
    valid_records = STAGED_POSTS.read(spark, data_dir).dropna(
        subset=["author_id", *tracked_cols]
    )
    # Most authors never change their profile, so only their first observation is needed.
    first_seen = valid_records.groupBy("author_id", *tracked_cols).agg(
        F.min("landed_at").alias("landed_at")
    )
    changed_authors = (
        first_seen.groupBy("author_id")
        .agg(count("landed_at").alias("identities"))
        .filter(col("identities") > 1)
    )
    candidates = first_seen.unionByName(
        lookup_join(
            valid_records.select(*first_seen.columns),
            changed_authors,
            ["author_id"],
            "left_semi",
        )
    )
    observations = bucket_by_time(
        greatest_per_key(candidates, ["author_id", "landed_at"], tracked_cols),
        "landed_at",
    )
    with_previous = with_neighbours(
        observations, ["author_id"], "landed_at", F.struct(*tracked_cols)
    )
    changes = with_previous.filter(
        ~col("previous").eqNullSafe(F.struct(*tracked_cols))
    ).select(*observations.columns)

    history_table = (warehouse or Warehouse.fresh(spark)).table(PROFILE_HISTORY)
    with ScratchSpace(spark) as scratch:
        versions = with_neighbours(
            scratch.keep(changes), ["author_id"], "landed_at", col("landed_at")
        )
        renames = {
            "position": "version_no",
            "landed_at": "valid_from",
            "following": "valid_to",
        }
        history_table.replace(versions.withColumnsRenamed(renames))
    return history_table.read()


def post_profile_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each stored post to its author's best snapshot from the latest hour at or before the post's hour.

    ``match_kind`` is same_hour, earlier or none.

    Snapshots are forward-filled on a timeline with one row per author and hour, which is then joined to the posts.
    """
    posts = (
        STORED_POSTS.read(spark, data_dir)
        .select("tweet_id", *AUTHOR_HOUR)
        .dropna(subset=["tweet_id", *HOUR_KEY])
    )
    author_snapshots = best_snapshots(STORED_AUTHORS.read(spark, data_dir))
    profiles = author_snapshots.select(
        *AUTHOR_HOUR, F.struct(*PROFILE.names).alias("own")
    )
    post_hours = posts.select(*AUTHOR_HOUR).dropna().distinct()

    author_window = Window.partitionBy("author_id").orderBy(*HOUR_KEY)
    timeline = post_hours.join(profiles, list(AUTHOR_HOUR), "full").select(
        *AUTHOR_HOUR,
        last("own", ignorenulls=True).over(author_window).alias("profile"),
        isnotnull("own").alias("same_hour"),
    )
    match_kind = (
        when(col("same_hour"), "same_hour")
        .when(isnotnull("profile"), "earlier")
        .otherwise("none")
    )
    return lookup_join(posts.distinct(), timeline, AUTHOR_HOUR).select(
        *posts.columns, "profile.*", match_kind.alias("match_kind")
    )


def daily_follower_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each author's daily follower count and change, forward-filling days without an observation.

    Each author has a row for every date from their first observation to their last. ``observed`` indicates whether
    a record landed on that date; if several did, the latest is used.
    """
    observations = STAGED_POSTS.read(spark, data_dir).select(
        "author_id",
        utc_date("landed_at").alias("day"),
        "landed_at",
        col("author_followers_count").alias("followers"),
    )
    daily_latest = greatest_per_key(
        observations.dropna(), ["author_id", "day"], ["landed_at", "followers"]
    )
    author_window = Window.partitionBy("author_id").orderBy("day")
    spans = daily_latest.withColumns(
        {
            "days_valid": coalesce(
                datediff(lead("day").over(author_window), "day"), lit(1)
            ),
            "change": col("followers").cast("long")
            - lag("followers").over(author_window),
        }
    )
    is_observed = col("age") == 0
    return spans.withColumn(
        "age", explode(sequence(lit(0), col("days_valid") - 1))
    ).select(
        "author_id",
        date_add("day", "age").alias("seen_date"),
        "followers",
        is_observed.alias("observed"),
        when(is_observed, col("change")).otherwise(0).alias("follower_change"),
    )


def author_posting_sessions(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    gap_minutes: int = 30,
) -> DataFrame:
    """Sessionize each author's posts, ending a session after more than ``gap_minutes`` of inactivity."""
    posts = read_posts(spark, data_dir, warehouse).dropna(subset="author_id")
    measures = {"num_tweets": lit(1), "engagement": engagement()}
    gap_seconds = gap_minutes * MINUTE_SECONDS
    sessions = sessionize(
        posts.withColumns(measures),
        ["author_id"],
        "created_at",
        gap_seconds,
        list(measures),
    )
    return sessions.withColumnsRenamed({"start": "session_start", "end": "session_end"})


def author_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily retention for author cohorts defined by first post date.

    ``retention`` is the share of the cohort that posted ``days_later`` days after the cohort date. Days with no
    active authors are omitted.
    """
    records = STAGED_POSTS.read(spark, data_dir).dropna(
        subset=["tweet_id", "author_id", "created_at"]
    )
    active_days = records.select(
        "author_id", utc_date("created_at").alias("day")
    ).distinct()
    counts = (
        active_days.withColumn(
            "cohort_date", F.min("day").over(Window.partitionBy("author_id"))
        )
        .groupBy("cohort_date", datediff("day", "cohort_date").alias("days_later"))
        .agg(count("*").alias("active_authors"))
    )
    cohort_size = first("active_authors").over(
        Window.partitionBy("cohort_date").orderBy("days_later")
    )
    return counts.withColumn("retention", col("active_authors") / cohort_size)


def author_share_of_voice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all authors by post count and compute their individual and cumulative share of voice.

    ``cumulative_share`` is the share of all posts by this author and those ranked above. Ties are broken by author id.
    """
    post_counts = (
        STAGED_POSTS.read(spark, data_dir)
        .dropna(subset=["tweet_id", "author_id"])
        .groupBy("author_id")
        .agg(count_distinct("tweet_id").alias("num_tweets"), lit(1).alias("authors"))
    )
    ranked = with_running_totals(
        post_counts, [], [desc("num_tweets"), "author_id"], ["num_tweets", "authors"]
    )
    return ranked.select(
        "author_id",
        "num_tweets",
        col("running_authors").alias("author_rank"),
        (col("num_tweets") / col("total_num_tweets")).alias("voice_share"),
        (col("running_num_tweets") / col("total_num_tweets")).alias("cumulative_share"),
    )
