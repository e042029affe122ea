"""The dashboard's fact tables, and the job that builds the full star schema from stored pages."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from postwharf.operators import facts
from postwharf.operators.dimensions import current_authors, current_posts
from postwharf.operators.pages import explode_page_entries, to_post_records
from postwharf.plans import layout
from postwharf.plans.dimensions import (
    media_dim_load,
    place_dim_load,
    prepare_author_merge,
    prepare_post_merge,
)
from postwharf.sources.inputs import SEARCH_PAGES, STAGED_POSTS
from postwharf.sources.scratch import ScratchSpace
from postwharf.sources.tables import TableSpec, Warehouse, run_concurrently

__all__ = ["post_author_fact", "star_schema_run", "totals_fact", "user_activity_fact"]

STAR_TABLES = (
    layout.POST_DIM,
    layout.AUTHOR_DIM,
    layout.PLACE_DIM,
    layout.MEDIA_DIM,
    layout.USER_ACTIVITY_FACT,
    layout.POST_AUTHOR_FACT,
    layout.TOTALS_FACT,
)


def user_activity_fact(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild the user activity fact: post count, active hours, first and last post, and reactions per author."""
    activity = facts.user_activity(current_posts(STAGED_POSTS.read(spark, data_dir)))
    return _overwrite_table(
        warehouse or Warehouse.fresh(spark), layout.USER_ACTIVITY_FACT, activity
    )


def post_author_fact(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild the post-author fact: each post and its engagement, joined to its author's profile for that hour."""
    staged = STAGED_POSTS.read(spark, data_dir)
    joined = facts.posts_with_authors(current_posts(staged), current_authors(staged))
    return _overwrite_table(
        warehouse or Warehouse.fresh(spark), layout.POST_AUTHOR_FACT, joined
    )


def totals_fact(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild the totals fact: a single row counting posts, authors, verified posts, hashtags and reactions."""
    staged = STAGED_POSTS.read(spark, data_dir)
    totals = facts.compute_totals(current_posts(staged), current_authors(staged))
    return _overwrite_table(
        warehouse or Warehouse.fresh(spark), layout.TOTALS_FACT, totals
    )


def star_schema_run(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the four dimensions from stored pages, rebuild the three dashboard facts, and count each table's rows.

    Every step is idempotent, so an interrupted run can safely be restarted.
    """
    warehouse = warehouse or Warehouse.fresh(spark)
    post_dim = warehouse.table(layout.POST_DIM)
    author_dim = warehouse.table(layout.AUTHOR_DIM)
    with ScratchSpace(spark) as scratch:
        records = scratch.keep(
            to_post_records(explode_page_entries(SEARCH_PAGES.read(spark, data_dir)))
        )
        run_concurrently(
            spark,
            lambda: prepare_post_merge(
                warehouse, scratch.keep(current_posts(records)), scratch
            ).apply(),
            lambda: prepare_author_merge(
                warehouse, scratch.keep(current_authors(records)), scratch
            ).apply(),
            lambda: place_dim_load(spark, data_dir, warehouse),
            lambda: media_dim_load(spark, data_dir, warehouse),
        )

    posts = post_dim.read()
    authors = author_dim.read()
    run_concurrently(
        spark,
        lambda: _overwrite_table(
            warehouse, layout.USER_ACTIVITY_FACT, facts.user_activity(posts)
        ),
        lambda: _overwrite_table(
            warehouse, layout.POST_AUTHOR_FACT, facts.posts_with_authors(posts, authors)
        ),
        lambda: _overwrite_table(
            warehouse, layout.TOTALS_FACT, facts.compute_totals(posts, authors)
        ),
    )

    counts = (
        warehouse.table(spec)
        .read()
        .select(lit(spec.name).alias("table_name"), count("*").alias("row_count"))
        for spec in STAR_TABLES
    )
    return reduce(DataFrame.unionByName, counts)


def _overwrite_table(warehouse: Warehouse, spec: TableSpec, df: DataFrame) -> DataFrame:
    table = warehouse.table(spec)
    table.replace(df)
    return table.read()
