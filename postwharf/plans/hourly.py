"""The post and author dimensions and the hourly fact, built and refreshed together."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from postwharf.functions.clock import hour_partition_columns
from postwharf.operators import search
from postwharf.operators.dimensions import (
    current_authors,
    current_posts,
    filter_usable_records,
)
from postwharf.operators.facts import HOURLY_REPORT_COLUMNS, hourly_fact
from postwharf.operators.merging import append_missing
from postwharf.operators.pages import explode_page_entries, to_post_records
from postwharf.operators.vocabulary import Vocabulary
from postwharf.plans.dimensions import (
    prepare_author_merge,
    prepare_post_merge,
    replace_posts,
)
from postwharf.plans.layout import AUTHOR_DIM, BACKFILL_STAGING, HOURLY_FACT, POST_DIM
from postwharf.schemas import HOUR_KEY
from postwharf.sources.deliveries import split_at_timestamp
from postwharf.sources.inputs import SEARCH_PAGES, STAGED_POSTS
from postwharf.sources.scratch import ScratchSpace
from postwharf.sources.tables import Warehouse, run_concurrently

__all__ = ["hourly_fact_build", "hourly_fact_late_refresh", "search_backfill_run"]


class HourlyMart:
    """Keeps both dimensions and the hourly fact equal to a full build of all records so far, regardless of batching."""

    def __init__(self, warehouse: Warehouse, countries: Vocabulary) -> None:
        self.posts = warehouse.table(POST_DIM)
        self.authors = warehouse.table(AUTHOR_DIM)
        self.fact = warehouse.table(HOURLY_FACT)
        self._countries = countries
        self._warehouse = warehouse
        self._spark = warehouse.spark

    def rebuild(self, records: DataFrame) -> None:
        """Overwrite all three tables with a full build from ``records``."""
        run_concurrently(
            self._spark,
            lambda: replace_posts(self._warehouse, records),
            lambda: self.authors.replace(current_authors(records)),
        )
        self._rebuild_fact()

    def refresh(self, records: DataFrame) -> None:
        """Upsert new records, however late, rewriting only the hourly partitions where a post or snapshot changes.

        The fact is written first. Changes are detected by comparing the records with the dimensions, so a retry finds
        the same partitions until the dimensions are written. A missing fact may be the result of a failed initial
        load, so it is rebuilt for all hours.
        """
        if self.posts.is_new() and self.authors.is_new():
            self.rebuild(records)
            return
        with ScratchSpace(self._spark) as scratch:
            posts, authors = run_concurrently(
                self._spark,
                lambda: prepare_post_merge(
                    self._warehouse, scratch.keep(current_posts(records)), scratch
                ),
                lambda: prepare_author_merge(
                    self._warehouse, scratch.keep(current_authors(records)), scratch
                ),
            )
            hours = posts.partitions | authors.partitions
            if hours and not self.fact.is_new():
                fact = scratch.keep(
                    hourly_fact(
                        posts.rows_after(hours),
                        authors.rows_after(hours),
                        self._countries,
                    )
                )
                self.fact.replace_partitions(
                    fact.repartition(*HOUR_KEY),
                    self.fact.partitions_of(fact),
                    posts.emptied,
                )
            run_concurrently(self._spark, posts.apply, authors.apply)
        if self.fact.is_new():
            self._rebuild_fact()

    def report(self) -> DataFrame:
        """Read the hourly fact, with the hour columns first."""
        return self.fact.read().select(*HOURLY_REPORT_COLUMNS)

    def _rebuild_fact(self) -> None:
        self.fact.replace(
            hourly_fact(self.posts.read(), self.authors.read(), self._countries)
        )


def hourly_fact_build(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build both dimensions and the hourly fact from staging, counting each post once.

    Each hour with posts has one row per top country, which is null if no post mentions one. Tied countries repeat
    the hour's measures, so these must not be summed across rows.
    """
    mart = HourlyMart(
        warehouse or Warehouse.fresh(spark), Vocabulary.of_countries(spark, data_dir)
    )
    mart.rebuild(STAGED_POSTS.read(spark, data_dir))
    return mart.report()


def hourly_fact_late_refresh(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    landed_from: datetime = datetime(2024, 1, 5, tzinfo=UTC),
) -> DataFrame:
    """Incrementally refresh the dimensions and the hourly fact with records that landed at or after ``landed_from``.

    If the warehouse has no fact yet, the earlier records are loaded first.
    """
    mart = HourlyMart(
        warehouse or Warehouse.fresh(spark), Vocabulary.of_countries(spark, data_dir)
    )
    earlier, recent = split_at_timestamp(
        STAGED_POSTS.read(spark, data_dir), "landed_at", landed_from
    )
    if mart.fact.is_new():
        mart.refresh(earlier)
    mart.refresh(recent)
    return mart.report()


def search_backfill_run(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    keyword: str = search.DEFAULT_KEYWORD,
    language: str = search.DEFAULT_LANGUAGE,
    run_date: date = date(2024, 1, 5),
) -> DataFrame:
    """Run a keyword search over stored pages, stage the matches and refresh the dimensions and the hourly fact.

    The search covers the 115 hours up to 18:00 UTC on the day before ``run_date``. Matches are upserted into the
    warehouse, so repeated or overlapping backfills do not double count.
    """
    warehouse = warehouse or Warehouse.fresh(spark)
    entries = search.filter_matching_entries(
        explode_page_entries(SEARCH_PAGES.read(spark, data_dir)), keyword, language
    )
    matches = filter_usable_records(to_post_records(entries)).filter(
        search.in_search_range(col("created_at"), lit(run_date))
    )

    staging = warehouse.table(BACKFILL_STAGING)
    partitions = append_missing(staging, matches.select("*", *hour_partition_columns()))
    mart = HourlyMart(warehouse, Vocabulary.of_countries(spark, data_dir))
    mart.refresh(staging.read(partitions))
    return mart.report()
