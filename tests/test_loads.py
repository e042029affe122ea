"""Test incremental loads, idempotent reruns and recovery from partial failures."""

import pytest

from postwharf.operators.dimensions import current_posts
from postwharf.operators.vocabulary import Vocabulary
from postwharf.plans import classic, layout
from postwharf.plans.dimensions import post_dim_upsert
from postwharf.plans.hourly import HourlyMart, hourly_fact_build, search_backfill_run
from postwharf.plans.star import star_schema_run
from postwharf.reports.countries import post_country_mentions
from postwharf.schemas import STAGED_RECORD
from postwharf.sources.inputs import POST_LINES, STORED_POSTS
from postwharf.sources.tables import Warehouse
from tests.compare import (
    assert_matches_reference_query,
    assert_same_rows,
    collect_sorted_rows,
)
from tests.failures import Outage, failing_write
from tests.made_up import at, make_df, record

FIRST_LOAD = [
    record("1", at(1, 10, 5), "France and india #x #y", author_id="a", verified=True),
    record("1", at(1, 10, 5), "France and india #x #y", author_id="a", verified=True),
    record("2", at(1, 10, 10), "#lead france france", author_id="b"),
    record("3", at(1, 10, 20), "New Zealand and Peru.", author_id="b"),
    record("4", at(1, 11), "oman sudan", author_id="c", verified=True),
    record("5", at(1, 12), "no places #z", author_id="d"),
    record("7", at(1, 13), "japan peru", author_id="e"),
]
RETURNING_AUTHOR = record(
    "6", at(1, 11, 30), "oman again", author_id="a", verified=True
)
# An update that moves the only post in hour 12 to another hour, and a new post that breaks the tie in hour 13.
LATE_LOAD = [
    record("5", at(1, 14), "india", like_count=1),
    record("8", at(1, 13), "Peru!"),
]


@pytest.fixture(scope="module")
def countries(spark, empty_folder):
    return Vocabulary.of_countries(spark, empty_folder)


def staged(spark, records):
    return make_df(spark, records, STAGED_RECORD)


def collect_hourly_measures(fact_df):
    return collect_sorted_rows(fact_df.drop("year", "month", "day"))


def test_exact_fact_matches_expected_measures(spark, warehouse, countries):
    mart = HourlyMart(warehouse, countries)
    mart.refresh(staged(spark, FIRST_LOAD))
    mart.refresh(staged(spark, [RETURNING_AUTHOR]))
    assert collect_hourly_measures(mart.report()) == [
        (10, 3, 1, 62, "3", 2, 3, 5, "france"),
        (11, 2, 2, 20, "6", 2, 0, 3, "oman"),
        (12, 1, 0, 12, "5", 1, 1, 0, None),
        (13, 1, 0, 10, "7", 1, 0, 2, "japan"),
        (13, 1, 0, 10, "7", 1, 0, 2, "peru"),
    ]


def test_classic_fact_matches_expected_measures(spark, warehouse, countries):
    for batch in (FIRST_LOAD, [*FIRST_LOAD, RETURNING_AUTHOR]):
        author_dim = classic.append_authors(warehouse, staged(spark, batch))
        post_dim = classic.append_posts(warehouse, staged(spark, batch))
    assert collect_hourly_measures(
        classic.rebuild_fact(warehouse, post_dim.read(), author_dim.read(), countries)
    ) == [
        (10, 3, 2, 84, "3", 2, 4, 5, "france"),
        (11, 1, 2, 20, "4", 1, 0, 4, "oman"),
        (13, 1, 0, 20, "7", 1, 0, 4, "japan"),
        (13, 1, 0, 20, "7", 1, 0, 4, "peru"),
    ]


def test_refresh_rewrites_only_affected_partitions(spark, warehouse, countries):
    mart = HourlyMart(warehouse, countries)
    mart.refresh(staged(spark, FIRST_LOAD))

    def list_unaffected_files():
        unaffected_partitions = {(2024, 1, 1, 10), (2024, 1, 1, 11)}
        tables = (mart.posts, mart.authors, mart.fact)
        return [
            collect_sorted_rows(
                table.read(unaffected_partitions).select("_metadata.file_path")
            )
            for table in tables
        ]

    files_before = list_unaffected_files()
    mart.refresh(staged(spark, LATE_LOAD))
    assert list_unaffected_files() == files_before
    top_countries = collect_sorted_rows(
        mart.report().select("hour", "most_mentioned_country")
    )
    assert top_countries == [
        (10, "france"),
        (11, "oman"),
        (11, "sudan"),
        (13, "peru"),
        (14, "india"),
    ]


@pytest.mark.parametrize(
    "spec",
    [layout.HOURLY_FACT, layout.AUTHOR_DIM, layout.POST_DIM],
    ids=lambda spec: spec.name,
)
def test_retried_refresh_matches_full_rebuild(spark, warehouse, countries, spec):
    mart = HourlyMart(warehouse, countries)
    rebuilt_mart = HourlyMart(Warehouse.fresh(spark), countries)
    mart.refresh(staged(spark, FIRST_LOAD))
    with failing_write(spec), pytest.raises(Outage):
        mart.refresh(staged(spark, LATE_LOAD))
    mart.refresh(staged(spark, LATE_LOAD))

    rebuilt_mart.rebuild(staged(spark, FIRST_LOAD + LATE_LOAD))
    for table in ("posts", "authors", "fact"):
        assert_same_rows(
            getattr(mart, table).read(), getattr(rebuilt_mart, table).read()
        )


def test_retried_and_repeated_upserts_report_original_merge_actions(
    spark, odd_folder, empty_folder, warehouse
):
    warehouse.table(layout.POST_DIM).start_from(
        current_posts(STORED_POSTS.read(spark, odd_folder))
    )
    with failing_write(layout.POST_DIM, after_writing=True), pytest.raises(Outage):
        post_dim_upsert(spark, odd_folder, warehouse)
    for _ in range(2):
        assert_matches_reference_query(
            post_dim_upsert(spark, odd_folder, warehouse), "post_dim_upsert", odd_folder
        )
    assert collect_sorted_rows(
        post_dim_upsert(spark, empty_folder, warehouse)
        .select("merge_action")
        .distinct()
    ) == [("kept",)]


def test_new_posts_are_appended_without_rewriting_partition(
    spark, warehouse, countries
):
    mart = HourlyMart(warehouse, countries)
    mart.refresh(staged(spark, FIRST_LOAD))
    files_before = {*mart.posts.read().inputFiles(), *mart.authors.read().inputFiles()}
    mart.refresh(staged(spark, [*FIRST_LOAD, RETURNING_AUTHOR]))
    files_after = {*mart.posts.read().inputFiles(), *mart.authors.read().inputFiles()}
    assert files_before < files_after and len(files_after - files_before) == 2


def test_report_raises_when_post_dim_is_missing(spark, odd_folder, warehouse):
    with pytest.raises(ValueError, match="has no post_dim"):
        post_country_mentions(spark, odd_folder, warehouse)


def test_backfill_is_idempotent(spark, odd_folder, warehouse):
    search_backfill_run(spark, odd_folder, warehouse)
    staged_count = warehouse.table(layout.BACKFILL_STAGING).read().count()
    assert_matches_reference_query(
        search_backfill_run(spark, odd_folder, warehouse),
        "search_backfill_run",
        odd_folder,
    )
    assert warehouse.table(layout.BACKFILL_STAGING).read().count() == staged_count > 0


def test_star_schema_skips_fact_after_dimension_failure_and_recovers(
    spark, odd_folder, warehouse
):
    with failing_write(layout.MEDIA_DIM), pytest.raises(Outage):
        star_schema_run(spark, odd_folder, warehouse)
    assert warehouse.table(layout.TOTALS_FACT).is_new()
    assert_matches_reference_query(
        star_schema_run(spark, odd_folder, warehouse), "star_schema_run", odd_folder
    )


def test_classic_cycle_skips_fact_after_load_failure(spark, odd_folder, warehouse):
    lines_df = POST_LINES.stream(spark, odd_folder)
    with failing_write(layout.CLASSIC_POST_DIM), pytest.raises(Outage):
        classic.run_cycle(
            warehouse, lines_df, Vocabulary.of_countries(spark, odd_folder)
        )
    assert warehouse.table(layout.CLASSIC_HOURLY_FACT).is_new()


def test_report_from_post_dim_matches_report_from_staging(
    spark, odd_folder, empty_folder, warehouse
):
    hourly_fact_build(spark, odd_folder, warehouse)
    assert_matches_reference_query(
        post_country_mentions(spark, empty_folder, warehouse),
        "post_country_mentions",
        odd_folder,
    )
