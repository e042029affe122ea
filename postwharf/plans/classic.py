"""The classic load cycle: land the JSON lines, append to both dimensions, then fully rebuild the hourly fact."""

from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from postwharf.operators import classic
from postwharf.operators.facts import HOURLY_REPORT_COLUMNS
from postwharf.operators.vocabulary import Vocabulary
from postwharf.plans.layout import (
    CLASSIC_AUTHOR_DIM,
    CLASSIC_HOURLY_FACT,
    CLASSIC_POST_DIM,
    STAGING,
)
from postwharf.schemas import HOUR_KEY
from postwharf.session import clone_session
from postwharf.sources.deliveries import split_at_timestamp
from postwharf.sources.inputs import (
    POST_LINES,
    STAGED_POSTS,
    STORED_AUTHORS,
    STORED_POSTS,
)
from postwharf.sources.scratch import ScratchSpace, materialize
from postwharf.sources.streams import process_all_available
from postwharf.sources.tables import Table, Warehouse, run_concurrently
from postwharf.streaming.landing import LineInbox, catch_up_landing, running_landing

__all__ = [
    "author_dim_append",
    "hourly_fact_as_written",
    "post_dim_append",
    "recurring_load_cycles",
    "scheduled_load_run",
]

# Temporary views that expose the candidate rows of the session's latest loads.
AUTHOR_CANDIDATES = "author_candidates"
POST_CANDIDATES = "post_candidates"

_COUNTED_TABLES = {
    "staged_rows": STAGING,
    "author_rows": CLASSIC_AUTHOR_DIM,
    "post_rows": CLASSIC_POST_DIM,
    "fact_rows": CLASSIC_HOURLY_FACT,
}


def append_authors(warehouse: Warehouse, staged: DataFrame) -> Table:
    """Append the snapshots of authors who are new or have an incomplete stored profile."""
    authors = warehouse.table(CLASSIC_AUTHOR_DIM)
    classic.author_candidates(staged).createOrReplaceTempView(AUTHOR_CANDIDATES)
    authors.append(
        classic.authors_to_append(
            staged.sparkSession.table(AUTHOR_CANDIDATES), authors.read()
        )
    )
    return authors


def append_posts(warehouse: Warehouse, staged: DataFrame) -> Table:
    """Append every distinct version of the posts that are not stored yet."""
    posts = warehouse.table(CLASSIC_POST_DIM)
    classic.post_candidates(staged).createOrReplaceTempView(POST_CANDIDATES)
    posts.append(classic.posts_to_append(staged, posts.read()))
    return posts


def rebuild_fact(
    warehouse: Warehouse, posts: DataFrame, authors: DataFrame, countries: Vocabulary
) -> DataFrame:
    """Rebuild the classic hourly fact from the given dimensions and return it."""
    fact = warehouse.table(CLASSIC_HOURLY_FACT)
    with ScratchSpace(warehouse.spark) as scratch:
        mentions = scratch.keep(classic.token_mentions(posts, countries))
        fact.replace(classic.hourly_fact(posts, authors, mentions))
    return fact.read().select(*HOURLY_REPORT_COLUMNS)


def run_cycle(
    warehouse: Warehouse, lines: DataFrame, countries: Vocabulary
) -> DataFrame:
    """Run one load cycle over a stream of JSON lines. If a load fails, the previous fact stays in place."""
    staged = warehouse.spark.table(catch_up_landing(lines, warehouse).name)
    authors, posts = run_concurrently(
        warehouse.spark,
        lambda: append_authors(warehouse, staged),
        lambda: append_posts(warehouse, staged),
    )
    return rebuild_fact(warehouse, posts.read(), authors.read(), countries)


def author_dim_append(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load staged profiles into the append-only author dimension.

    Authors whose stored rows are all complete are skipped, even for a new hour.
    """
    warehouse = warehouse or Warehouse.fresh(spark)
    warehouse.table(CLASSIC_AUTHOR_DIM).start_from(STORED_AUTHORS.read(spark, data_dir))
    return append_authors(warehouse, STAGED_POSTS.read(spark, data_dir)).read()


def post_dim_append(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load staged posts into the append-only post dimension.

    All versions of a new post are inserted, and existing posts are never updated.
    """
    warehouse = warehouse or Warehouse.fresh(spark)
    warehouse.table(CLASSIC_POST_DIM).start_from(STORED_POSTS.read(spark, data_dir))
    return append_posts(warehouse, STAGED_POSTS.read(spark, data_dir)).read()


def hourly_fact_as_written(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild the hourly fact from the stored dimensions using the classic rules, which count joined rows.

    The joins fan out: a post counts once per combination of author snapshot in its hour and country it mentions, and
    is dropped if it has no such snapshot. There is one row per hour and top country, and none for hours without
    mentions.
    """
    warehouse = warehouse or Warehouse.fresh(spark)
    posts, authors = (
        spark.table(warehouse.attach(table, data_dir))
        for table in (STORED_POSTS, STORED_AUTHORS)
    )
    return rebuild_fact(
        warehouse, posts, authors, Vocabulary.of_countries(spark, data_dir)
    )


def scheduled_load_run(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Run one classic cycle from the JSON lines to the hourly fact. Schedule this job every few minutes.

    New dimensions are seeded from the stored ones. Each cycle loads all of staging, so rows without an id and the
    snapshots of incomplete authors are appended every time. If the landing stream is running elsewhere, the cycle
    loads what it has landed so far; otherwise it first resumes the stream until the backlog is processed.
    """
    warehouse = warehouse or Warehouse.fresh(spark)
    _initialize_dimensions(warehouse, data_dir)
    return run_cycle(
        warehouse,
        POST_LINES.stream(spark, data_dir),
        Vocabulary.of_countries(spark, data_dir),
    )


def recurring_load_cycles(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    second_cycle_from: datetime = datetime(2024, 1, 1, tzinfo=UTC),
) -> DataFrame:
    """Run three classic cycles, each in a new session, alongside one continuously running landing stream.

    The first sees the lines received before ``second_cycle_from``, the second all lines, and the third no new data.
    After each, the rows in staging, both dimensions and the fact are counted per hour to show which keep growing.
    """
    warehouse = warehouse or Warehouse.fresh(spark)
    _initialize_dimensions(warehouse, data_dir)
    inbox, counts = LineInbox(warehouse), []
    batches = split_at_timestamp(
        POST_LINES.read(spark, data_dir), "received_at", second_cycle_from
    )
    with running_landing(
        inbox.stream(), warehouse, every="200 milliseconds"
    ) as landing_query:
        for cycle, lines in enumerate([*batches, None], start=1):
            if lines is not None:
                inbox.deliver(f"cycle_{cycle}", lines)
                process_all_available(landing_query)
            loader = Warehouse(clone_session(spark), warehouse.root, warehouse.database)
            run_cycle(
                loader,
                LineInbox(loader).stream(),
                Vocabulary.of_countries(loader.spark, data_dir),
            )
            counts.append(
                materialize(
                    _count_rows_per_hour(warehouse).select(
                        lit(cycle).alias("cycle"), "*"
                    )
                )
            )
    return reduce(DataFrame.unionByName, counts)


def _initialize_dimensions(warehouse: Warehouse, data_dir: str) -> None:
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.table(CLASSIC_AUTHOR_DIM).start_from(
            STORED_AUTHORS.read(warehouse.spark, data_dir)
        ),
        lambda: warehouse.table(CLASSIC_POST_DIM).start_from(
            STORED_POSTS.read(warehouse.spark, data_dir)
        ),
    )


def _count_rows_per_hour(warehouse: Warehouse) -> DataFrame:
    tagged = (
        warehouse.table(spec).read().withColumn("table", lit(name))
        for name, spec in _COUNTED_TABLES.items()
    )
    combined = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tagged
    )
    counts = (count_if(col("table") == name).alias(name) for name in _COUNTED_TABLES)
    return combined.groupBy(*HOUR_KEY).agg(
        *counts, F.max("num_tweets").alias("num_tweets")
    )
